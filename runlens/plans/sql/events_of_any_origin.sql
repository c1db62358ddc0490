-- Every run and activity event with all that can be read from its payload.
-- uses: payload_values
SELECT origin, partition_id, sequence_no, record_index, raw_id, ingest_utc,
       if(is_activity,
          coalesce(moment['time'], moment['env_time'], moment['TimeGenerated']),
          coalesce(moment['time'], moment['TimeGenerated'], moment['env_time'])) AS event_time_utc,
       strftime(event_time_utc, '%Y%m%d')::INTEGER AS date_key,
       coalesce(moment['start'], moment['Start']) AS start_utc,
       coalesce(moment['end'], moment['End']) AS end_utc,
       coalesce(source, 'adf') AS source,
       if(is_activity, coalesce(scalar['activityName'], scalar['ActivityName']), NULL) AS activity_name,
       if(is_activity, coalesce(scalar['activityType'], scalar['ActivityType']), NULL) AS activity_type,
       if(is_activity, coalesce(scalar['activityRunId'], scalar['ActivityRunId']), NULL) AS activity_run_id,
       coalesce(scalar['pipelineName'], scalar['PipelineName']) AS pipeline_name,
       coalesce(
           if(is_activity, NULL, coalesce(scalar['runId'], scalar['RunId'])),
           scalar['pipelineRunId'], scalar['PipelineRunId'], scalar['correlationId'], scalar['CorrelationId']
       ) AS pipeline_run_id,
       if(is_activity, 'activity_run', 'pipeline_run') AS entity_type,
       if(is_activity, activity_name, pipeline_name) AS entity_name,
       if(is_activity, activity_run_id, pipeline_run_id) AS run_id,
       coalesce(scalar['status'], scalar['Status'], status) AS status,
       level, category, resource_id, operation_name,
       try_cast(date_diff('second', date_trunc('second', event_time_utc), date_trunc('second', ingest_utc)) AS INTEGER)
           AS ingestion_latency_sec,
       if(end_utc > TIMESTAMP '1900-01-01',
          try_cast(date_diff('second', date_trunc('second', start_utc), date_trunc('second', end_utc)) AS INTEGER),
          NULL) AS duration_sec_derived,
       if(is_activity, coalesce(property['Input'], quoted['Input']), NULL) AS input_json,
       if(is_activity, coalesce(property['Output'], quoted['Output']), NULL) AS output_json,
       if(is_activity, coalesce(property['Error'], quoted['Error']), NULL) AS error_json,
       coalesce(container['tags'], quoted['tags'], container['Tags'], quoted['Tags']) AS tags_json,
       try_cast(regexp_extract(output_json ->> '$.rowsCopied', '^[+-]?\d+$') AS BIGINT) AS rows_copied,
       try_cast(regexp_extract(output_json ->> '$.copyDuration', '^[+-]?\d+$') AS INTEGER) AS copy_duration_sec,
       try_cast(regexp_extract(output_json ->> '$.executionDetails[0].profile.queue.duration', '^[+-]?\d+$') AS INTEGER)
           AS queuing_duration_sec,
       [
           text ->> '$' FOR text IN json_extract(error_json, ['$.message', '$.Message', '$.details'])
           IF json_type(text) NOT IN ('OBJECT', 'ARRAY', 'NULL')
       ][1] AS error_message,
       payload_obj_json AS payload_json
FROM (SELECT *, folded_category = 'activityruns' AS is_activity FROM payload_values)
WHERE folded_category IN ('activityruns', 'pipelineruns')

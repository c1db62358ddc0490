-- uses: latest_runs, payload_values, stored_events
WITH firings AS (
    SELECT lower(rtrim(coalesce(scalar['triggerName'], scalar['TriggerName']), ' ')) AS trigger_name,
           lower(rtrim(coalesce(
               scalar['runId'], scalar['RunId'], scalar['pipelineRunId'], scalar['PipelineRunId'],
               scalar['correlationId'], scalar['CorrelationId']
           ), ' ')) AS folded_run,
           min(coalesce(moment['time'], moment['TimeGenerated'], moment['env_time'])) AS fired_utc
    FROM payload_values
    WHERE origin = 'stored' AND folded_category = 'triggerruns'
    GROUP BY 1, 2
), delays AS (
    SELECT *, date_diff('second', date_trunc('second', fired_utc), date_trunc('second', began_utc)) AS delay
    FROM firings
    LEFT JOIN (
        SELECT folded_run,
               coalesce(min(start_utc) FILTER (start_utc > TIMESTAMP '1900-01-01'), min(event_time_utc)) AS began_utc
        FROM stored_events
        WHERE entity_type = 'pipeline_run'
        GROUP BY 1
    ) USING (folded_run)
    WHERE trigger_name IS NOT NULL AND folded_run IS NOT NULL
)
SELECT trigger_name, count(*) AS fired_runs, count(*) - count(raw_id) AS silent_runs,
       count(*) FILTER (failed) AS failed_runs, avg(delay) AS avg_delay_sec, max(delay) AS max_delay_sec,
       max(fired_utc) AS last_fired_utc
FROM delays LEFT JOIN latest_runs USING (folded_run)
GROUP BY 1

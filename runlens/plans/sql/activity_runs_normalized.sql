-- uses: stored_events
SELECT raw_id, ingest_utc, event_time_utc, start_utc, end_utc, source,
       activity_name, activity_type, activity_run_id, pipeline_name, pipeline_run_id,
       status, level, category, resource_id, operation_name, ingestion_latency_sec, duration_sec_derived,
       rows_copied, copy_duration_sec, queuing_duration_sec, error_message,
       input_json, output_json, error_json, tags_json, payload_json
FROM stored_events
WHERE entity_type = 'activity_run'

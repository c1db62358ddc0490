-- uses: stored_events
SELECT raw_id, ingest_utc, event_time_utc, start_utc, end_utc, source,
       entity_type, entity_name, run_id, pipeline_run_id, activity_run_id, activity_type,
       status, level, category, resource_id, operation_name, ingestion_latency_sec, duration_sec_derived,
       rows_copied, copy_duration_sec, queuing_duration_sec, error_message,
       input_json, output_json, error_json, tags_json, payload_json
FROM stored_events

-- uses: keyed_events
SELECT raw_id, date_key, source_key, entity_key, status_key, severity_key, category_key, resource_key, operation_key,
       event_time_utc, ingest_utc, start_utc, end_utc, ingestion_latency_sec, duration_sec_derived,
       rows_copied, copy_duration_sec, queuing_duration_sec, run_id, pipeline_run_id, activity_run_id, activity_type,
       error_message, input_json, output_json, error_json, tags_json, payload_json
FROM keyed_events

-- uses: stored_events
SELECT raw_id, ingest_utc, event_time_utc, start_utc, end_utc, source, run_id, pipeline_name,
       status, level, category, resource_id, operation_name, ingestion_latency_sec, duration_sec_derived,
       tags_json, payload_json
FROM stored_events
WHERE entity_type = 'pipeline_run'

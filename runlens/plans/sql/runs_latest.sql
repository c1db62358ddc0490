-- uses: latest_runs
SELECT source, pipeline_name, pipeline_run_id, status, event_time_utc, ingest_utc,
       duration_sec_derived, ingestion_latency_sec, resource_id, operation_name, payload_json, 1 AS rn
FROM latest_runs

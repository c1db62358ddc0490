-- uses: stored_events
SELECT source, entity_name AS pipeline_name, pipeline_run_id, status, event_time_utc, ingest_utc,
       duration_sec_derived, ingestion_latency_sec, resource_id, operation_name, payload_json, 1 AS rn
FROM stored_events
WHERE entity_type = 'activity_run' AND pipeline_run_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY folded_run ORDER BY event_time_utc DESC NULLS LAST, ingest_utc DESC, raw_id DESC
) = 1

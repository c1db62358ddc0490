-- uses: stored_events
SELECT *, count(*) OVER (PARTITION BY folded_run) AS events_seen
FROM stored_events
WHERE entity_type = 'pipeline_run' AND pipeline_run_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY folded_run ORDER BY event_time_utc DESC NULLS LAST, ingest_utc DESC, raw_id DESC
) = 1

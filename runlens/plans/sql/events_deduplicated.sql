-- uses: stored_events
SELECT raw_id, entity_type, run_id, status, event_time_utc, ingest_utc,
       count(*) OVER same AS copies, max(ingest_utc) OVER same AS last_ingest_utc
FROM stored_events
WINDOW same AS (
    PARTITION BY entity_type, folded_id, folded_status, event_time_utc,
                 if(run_id IS NULL OR event_time_utc IS NULL, raw_id, NULL)
)
QUALIFY row_number() OVER (same ORDER BY ingest_utc, raw_id) = 1

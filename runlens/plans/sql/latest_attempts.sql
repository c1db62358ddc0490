-- uses: stored_events
SELECT *
FROM stored_events
WHERE activity_run_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY folded_id ORDER BY event_time_utc DESC NULLS LAST, ingest_utc DESC, raw_id DESC
) = 1

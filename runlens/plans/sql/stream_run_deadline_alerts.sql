-- uses: stored_events
WITH runs AS (
    SELECT folded_run AS pipeline_run_id,
           min(event_time_utc) FILTER (folded_status IN ('queued', 'inprogress')) AS opened_utc,
           opened_utc + INTERVAL 30 MINUTES AS deadline_utc,
           min(event_time_utc) FILTER (folded_status IN ('succeeded', 'failed', 'error', 'cancelled')) AS closed_utc
    FROM stored_events
    WHERE entity_type = 'pipeline_run' AND folded_run IS NOT NULL
    GROUP BY 1
)
SELECT *
FROM runs
WHERE deadline_utc < (SELECT max(ingest_utc) FROM raw_diagnostics) AND (closed_utc IS NULL OR closed_utc > deadline_utc)

-- uses: stored_events
WITH stays AS (
    SELECT *
    FROM stored_events
    WHERE run_id IS NOT NULL AND status IS NOT NULL AND event_time_utc IS NOT NULL
    QUALIFY folded_status IS DISTINCT FROM
        lag(folded_status) OVER (PARTITION BY entity_type, folded_id ORDER BY event_time_utc, ingest_utc, raw_id)
), moves AS (
    SELECT entity_type, folded_status AS from_status, lead(folded_status) OVER in_order AS to_status,
           lead(event_time_utc) OVER in_order AS left_utc,
           date_diff('second', date_trunc('second', event_time_utc), date_trunc('second', left_utc)) AS stayed
    FROM stays
    WINDOW in_order AS (PARTITION BY entity_type, folded_id ORDER BY event_time_utc, ingest_utc, raw_id)
)
SELECT entity_type, from_status, to_status, count(*) AS transitions, avg(stayed) AS avg_sec, max(stayed) AS max_sec
FROM moves
WHERE to_status IS NOT NULL
GROUP BY 1, 2, 3

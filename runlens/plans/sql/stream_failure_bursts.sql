-- uses: stored_events
WITH gaps AS (
    SELECT *, event_time_utc > lag(event_time_utc) OVER in_order + INTERVAL 10 MINUTES AS follows_gap
    FROM stored_events
    WHERE failed AND resource_id IS NOT NULL AND event_time_utc IS NOT NULL
    WINDOW in_order AS (PARTITION BY folded_resource ORDER BY event_time_utc)
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY folded_resource ORDER BY event_time_utc) AS burst
    FROM gaps
)
SELECT folded_resource AS resource_id,
       min(event_time_utc) AS first_failure_utc, max(event_time_utc) AS last_failure_utc,
       count(*) AS failures, count(DISTINCT folded_run) AS runs
FROM numbered
GROUP BY folded_resource, burst
HAVING count(*) >= 3

-- uses: stored_events
WITH failures AS (
    SELECT * FROM stored_events WHERE failed AND pipeline_run_id IS NOT NULL AND event_time_utc IS NOT NULL
)
SELECT a.raw_id, a.pipeline_run_id, a.activity_name, a.event_time_utc AS activity_failed_utc,
       min(r.event_time_utc) AS run_failed_utc, count(r.raw_id) > 0 AS fatal
FROM failures AS a
LEFT JOIN failures AS r
    ON r.entity_type = 'pipeline_run' AND r.folded_run = a.folded_run
   AND r.event_time_utc BETWEEN a.event_time_utc AND a.event_time_utc + INTERVAL 1 HOUR
WHERE a.entity_type = 'activity_run'
GROUP BY 1, 2, 3, 4

-- uses: keyed_events
WITH page AS (
    SELECT *, status_key IS NOT NULL AND folded_status IN ('succeeded', 'cancelled') AS chosen
    FROM keyed_events
    WHERE date_key BETWEEN 20241201 AND 20241231 AND entity_key IS NOT NULL AND entity_type = 'activity_run'
)
SELECT resource_key, resource_name,
       count(*) FILTER (chosen) AS events,
       count(*) FILTER (failed) AS failures,
       (events - failures) / events AS success_rate,
       avg(duration_sec_derived) FILTER (chosen) AS avg_duration_sec,
       avg(ingestion_latency_sec) FILTER (chosen) AS avg_ingestion_latency_sec
FROM page LEFT JOIN dim_resource USING (resource_key)
GROUP BY 1, 2
HAVING bool_or(chosen)

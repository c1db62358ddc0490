-- uses: keyed_events
WITH entities AS (
    SELECT entity_key, d.entity_type, d.entity_name,
           count(*) AS events,
           count(*) FILTER (failed) AS failures,
           coalesce((events - failures) / nullif(events, 0), 0) AS success_rate,
           avg(duration_sec_derived) AS avg_duration_sec,
           avg(ingestion_latency_sec) AS avg_ingestion_latency_sec
    FROM keyed_events LEFT JOIN dim_entity AS d USING (entity_key)
    GROUP BY 1, 2, 3
)
SELECT *, if(entity_key IS NULL, NULL, rank() OVER peers)::INTEGER AS failure_rank
FROM entities
WINDOW peers AS (PARTITION BY lower(rtrim(entity_type, ' ')) ORDER BY failures DESC)

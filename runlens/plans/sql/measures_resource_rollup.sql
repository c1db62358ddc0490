-- uses: keyed_events
WITH estate AS (
    SELECT resource_key, lower(rtrim(subscription_id, ' ')) AS subscription_id,
           lower(rtrim(resource_group_name, ' ')) AS resource_group_name, lower(rtrim(resource_id, ' ')) AS resource_id
    FROM dim_resource
)
SELECT (3 - bit_count(grouping(subscription_id, resource_group_name, estate.resource_id)))::INTEGER AS depth,
       subscription_id, resource_group_name, estate.resource_id,
       count(*) AS events,
       count(*) FILTER (failed) AS failures,
       coalesce((events - failures) / nullif(events, 0), 0) AS success_rate,
       avg(duration_sec_derived) AS avg_duration_sec,
       avg(ingestion_latency_sec) AS avg_ingestion_latency_sec
FROM keyed_events LEFT JOIN estate USING (resource_key)
GROUP BY ROLLUP (subscription_id, resource_group_name, estate.resource_id)

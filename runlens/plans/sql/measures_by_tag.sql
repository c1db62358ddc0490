-- uses: stored_events
WITH entries AS (
    SELECT raw_id, unnest(map_entries(json_transform(tags_json, '"MAP(VARCHAR, JSON)"'))) AS entry FROM stored_events
), tags AS (
    SELECT DISTINCT raw_id, lower(rtrim(entry.key, ' ')) AS tag_key, lower(rtrim(entry.value ->> '$', ' ')) AS tag_value
    FROM entries
    WHERE json_type(entry.value) NOT IN ('OBJECT', 'ARRAY', 'NULL')
)
SELECT tag_key, tag_value,
       count(*) AS events,
       count(*) FILTER (failed) AS failures,
       coalesce((events - failures) / nullif(events, 0), 0) AS success_rate,
       avg(duration_sec_derived) AS avg_duration_sec,
       avg(ingestion_latency_sec) AS avg_ingestion_latency_sec
FROM tags JOIN stored_events USING (raw_id)
GROUP BY 1, 2

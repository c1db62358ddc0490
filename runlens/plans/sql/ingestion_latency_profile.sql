-- uses: stored_events
WITH groups AS (
    SELECT ingest_utc::DATE AS ingest_date, lower(rtrim(source, ' ')) AS source, count(*) AS events,
           count(ingestion_latency_sec) AS measured, count(*) FILTER (ingestion_latency_sec < 0) AS negative,
           list(ingestion_latency_sec ORDER BY ingestion_latency_sec NULLS LAST) AS ascending
    FROM stored_events
    GROUP BY 1, 2
)
SELECT * EXCLUDE (ascending),
       ascending[(measured * 50 + 99) // 100] AS p50_sec,
       ascending[(measured * 95 + 99) // 100] AS p95_sec,
       ascending[(measured * 99 + 99) // 100] AS p99_sec,
       ascending[measured] AS max_sec,
       list_avg(ascending) AS avg_sec
FROM groups

WITH stored AS (
    SELECT 'archive' AS store, table_name AS segment, time_generated AS logged, 30 AS days_kept FROM workspace_logs
    UNION ALL
    SELECT 'hot', partition_id::VARCHAR, enqueued_utc, 7 FROM hub_messages
), judged AS (
    SELECT *, logged >= TIMESTAMP '2025-01-15' - to_days(days_kept) AS stays FROM stored
)
SELECT store, segment, count(*) FILTER (stays) AS rows_kept, count(*) FILTER (NOT stays) AS rows_removed,
       min(logged) FILTER (stays) AS oldest_kept_utc
FROM judged
GROUP BY store, segment

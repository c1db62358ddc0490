-- uses: latest_attempts
WITH spans AS (
    SELECT *
    FROM latest_attempts
    WHERE resource_id IS NOT NULL AND duration_sec_derived IS NOT NULL AND end_utc > start_utc
), steps AS (
    SELECT folded_resource, start_utc AS instant, 1 AS step FROM spans
    UNION ALL
    SELECT folded_resource, end_utc, -1 FROM spans
), levels AS (
    SELECT *, sum(step) OVER in_order AS running, epoch_us(lead(instant) OVER in_order) - epoch_us(instant) AS lasting
    FROM steps
    WINDOW in_order AS (PARTITION BY folded_resource ORDER BY instant)
)
SELECT folded_resource AS resource_id, count(*) // 2 AS attempts, max(running)::BIGINT AS peak_running,
       first(instant ORDER BY running DESC, instant) AS peak_utc, sum(lasting) FILTER (running > 0) / 1e6 AS busy_sec
FROM levels
GROUP BY 1

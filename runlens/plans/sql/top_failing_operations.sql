-- uses: keyed_events
WITH operations AS (
    SELECT operation_key, d.operation_name,
           count(*) AS events,
           count(*) FILTER (failed) AS failures,
           coalesce((events - failures) / nullif(events, 0), 0) AS success_rate,
           avg(duration_sec_derived) AS avg_duration_sec,
           avg(ingestion_latency_sec) AS avg_ingestion_latency_sec
    FROM keyed_events JOIN dim_operation AS d USING (operation_key)
    GROUP BY 1, 2
)
SELECT (row_number() OVER (ORDER BY failures DESC, operation_key))::INTEGER AS failure_rank, *
FROM operations
WHERE failures > 0
QUALIFY failure_rank <= 20

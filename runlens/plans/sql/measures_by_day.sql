-- uses: keyed_events, load_dim_date
WITH days AS (
    SELECT date_key, calendar_date, day_name,
           count(raw_id) AS events,
           count(*) FILTER (failed) AS failures,
           coalesce((events - failures) / nullif(events, 0), 0) AS success_rate,
           avg(duration_sec_derived) AS avg_duration_sec,
           avg(ingestion_latency_sec) AS avg_ingestion_latency_sec
    FROM load_dim_date LEFT JOIN keyed_events USING (date_key)
    GROUP BY 1, 2, 3
)
SELECT *, coalesce(sum(events - failures) OVER seven / nullif(sum(events) OVER seven, 0), 0) AS success_rate_7d
FROM days
WINDOW seven AS (ORDER BY date_key ROWS 6 PRECEDING)

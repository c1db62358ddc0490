-- uses: keyed_events, load_dim_date
SELECT (4 - bit_count(grouping(year, quarter, month_number, week_of_year)))::INTEGER AS depth,
       year, quarter, month_number, week_of_year,
       count(*) AS events,
       count(*) FILTER (failed) AS failures,
       coalesce((events - failures) / nullif(events, 0), 0) AS success_rate,
       avg(duration_sec_derived) AS avg_duration_sec,
       avg(ingestion_latency_sec) AS avg_ingestion_latency_sec
FROM keyed_events LEFT JOIN load_dim_date USING (date_key)
GROUP BY ROLLUP (year, quarter, month_number, week_of_year)

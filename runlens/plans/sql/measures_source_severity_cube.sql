-- uses: keyed_events
SELECT grouping(s.source) = 0 AS by_source, grouping(severity) = 0 AS by_severity,
       grouping(c.category) = 0 AS by_category,
       s.source, severity, c.category,
       count(*) AS events,
       count(*) FILTER (failed) AS failures,
       coalesce((events - failures) / nullif(events, 0), 0) AS success_rate,
       avg(duration_sec_derived) AS avg_duration_sec,
       avg(ingestion_latency_sec) AS avg_ingestion_latency_sec
FROM keyed_events
LEFT JOIN dim_source AS s USING (source_key)
LEFT JOIN dim_severity USING (severity_key)
LEFT JOIN dim_category AS c USING (category_key)
GROUP BY CUBE (s.source, severity, c.category)

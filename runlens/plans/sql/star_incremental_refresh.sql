-- uses: folded_events
SELECT year(event_time_utc)::SMALLINT AS year, month(event_time_utc)::TINYINT AS month_number,
       count(*) AS events,
       count(*) FILTER (failed) AS failures,
       (events - failures) / events AS success_rate,
       avg(duration_sec_derived) AS avg_duration_sec,
       avg(ingestion_latency_sec) AS avg_ingestion_latency_sec
FROM folded_events
WHERE origin IN ('stored', 'waiting')
GROUP BY 1, 2

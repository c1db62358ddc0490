-- uses: folded_events
SELECT event_time_utc::DATE AS event_date, entity_type,
       count(*) AS events,
       count(*) FILTER (failed) AS failures,
       coalesce((events - failures) / nullif(events, 0), 0) AS success_rate,
       avg(duration_sec_derived) AS avg_duration_sec,
       avg(ingestion_latency_sec) AS avg_ingestion_latency_sec,
       count(*) FILTER (origin = 'waiting') AS new_events,
       count(DISTINCT origin) = 2 AS restated
FROM folded_events
WHERE origin IN ('stored', 'waiting')
GROUP BY 1, 2

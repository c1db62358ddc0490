-- uses: waiting_events
SELECT date_trunc('hour', event_time_utc) AS hour_utc, entity_type,
       count(*) AS events,
       count(*) FILTER (failed) AS failures,
       coalesce((events - failures) / nullif(events, 0), 0) AS success_rate,
       avg(duration_sec_derived) AS avg_duration_sec,
       avg(ingestion_latency_sec) AS avg_ingestion_latency_sec
FROM waiting_events
WHERE event_time_utc IS NOT NULL
GROUP BY 1, 2

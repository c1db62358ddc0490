-- uses: folded_events
SELECT if(entity_name IS NULL, NULL, entity_type) AS entity_type,
       count(*) AS events,
       count(*) FILTER (failed) AS failures,
       coalesce((events - failures) / nullif(events, 0), 0) AS success_rate,
       avg(duration_sec_derived) AS avg_duration_sec,
       avg(ingestion_latency_sec) AS avg_ingestion_latency_sec
FROM folded_events
WHERE origin IN ('stored', 'waiting')
GROUP BY 1

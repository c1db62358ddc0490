-- uses: keyed_events
SELECT status_key, d.status,
       count(*) AS events,
       any_value(all_failures) AS failures,
       (events - failures) / events AS success_rate,
       avg(duration_sec_derived) AS avg_duration_sec,
       avg(ingestion_latency_sec) AS avg_ingestion_latency_sec,
       count(*) FILTER (failed) AS own_failures,
       (events - own_failures) / events AS own_success_rate
FROM (SELECT *, count(*) FILTER (failed) OVER () AS all_failures FROM keyed_events)
LEFT JOIN dim_status AS d USING (status_key)
GROUP BY 1, 2

-- uses: stored_events
SELECT raw_id, event_time_utc, start_utc, end_utc, ingestion_latency_sec, duration_sec_derived, date_key
FROM stored_events

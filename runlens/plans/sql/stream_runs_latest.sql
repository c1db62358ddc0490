-- uses: latest_runs
SELECT pipeline_run_id, pipeline_name, status, event_time_utc, ingest_utc, duration_sec_derived, events_seen
FROM latest_runs

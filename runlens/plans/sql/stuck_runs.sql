-- uses: latest_runs, stored_events
SELECT pipeline_run_id, pipeline_name, status, resource_id, last_sign_utc,
       date_diff('second', date_trunc('second', last_sign_utc), TIMESTAMP '2025-01-03') AS silent_sec
FROM latest_runs
JOIN (SELECT folded_run, max(event_time_utc) AS last_sign_utc FROM stored_events GROUP BY 1) USING (folded_run)
WHERE folded_status IN ('queued', 'inprogress') AND last_sign_utc < TIMESTAMP '2025-01-03' - INTERVAL 1 HOUR

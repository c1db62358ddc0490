-- uses: latest_attempts, latest_runs
SELECT r.pipeline_run_id, r.pipeline_name, r.event_time_utc AS run_failed_utc,
       count(a.raw_id) OVER (PARTITION BY r.raw_id) AS failed_attempts,
       a.activity_run_id, a.activity_name, a.activity_type, a.error_message, a.event_time_utc AS activity_failed_utc
FROM latest_runs AS r
LEFT JOIN latest_attempts AS a ON a.folded_run = r.folded_run AND a.failed
WHERE r.failed
QUALIFY row_number() OVER (PARTITION BY r.raw_id ORDER BY a.event_time_utc NULLS LAST, a.raw_id) = 1

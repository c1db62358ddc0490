-- uses: latest_attempts, latest_runs
SELECT coalesce(r.folded_run, a.folded_run) AS pipeline_run_id, r.raw_id IS NOT NULL AS has_run_event,
       r.pipeline_name, r.status AS run_status, r.duration_sec_derived AS run_duration_sec,
       count(a.raw_id) AS attempts, count(*) FILTER (a.failed) AS failed_attempts,
       sum(a.duration_sec_derived)::BIGINT AS activity_sec, try_cast(sum(a.rows_copied) AS BIGINT) AS rows_copied,
       max(a.event_time_utc) AS last_activity_utc
FROM latest_runs AS r
FULL JOIN (SELECT * FROM latest_attempts WHERE folded_run IS NOT NULL) AS a ON a.folded_run = r.folded_run
GROUP BY 1, 2, 3, 4, 5

-- uses: latest_attempts
WITH tries AS (
    SELECT *, max(event_time_utc) FILTER (failed) OVER (PARTITION BY folded_name, folded_run) AS last_failure
    FROM latest_attempts
    WHERE folded_run IS NOT NULL AND folded_name IS NOT NULL AND event_time_utc IS NOT NULL
)
SELECT folded_name AS activity_name, count(*) AS attempts, count(*) FILTER (failed) AS failed_attempts,
       count(DISTINCT folded_run) AS runs, count(DISTINCT folded_run) FILTER (failed) AS runs_with_failure,
       count(DISTINCT folded_run) FILTER (folded_status = 'succeeded' AND event_time_utc > last_failure)
           AS recovered_runs,
       coalesce(sum(duration_sec_derived) FILTER (failed AND duration_sec_derived > 0), 0)::BIGINT AS lost_sec
FROM tries
GROUP BY 1

-- uses: latest_runs
SELECT event_time_utc::DATE AS run_date, folded_name AS pipeline_name, count(*) AS runs,
       count(*) FILTER (folded_status = 'succeeded') AS succeeded,
       count(*) FILTER (r.failed) AS failed,
       count(*) FILTER (folded_status IN ('queued', 'inprogress')) AS unfinished,
       count(*) FILTER (NOT r.failed) - succeeded - unfinished AS other,
       count(*) FILTER (NOT r.failed) / runs AS success_rate,
       avg(duration_sec_derived) AS avg_duration_sec
FROM latest_runs AS r
GROUP BY 1, 2

-- uses: latest_runs
WITH decided AS (
    SELECT *, count(*) FILTER (NOT failed) OVER in_order AS successes_so_far, row_number() OVER in_order AS place,
           lead(event_time_utc) OVER in_order AS next_time
    FROM latest_runs
    WHERE resource_id IS NOT NULL AND pipeline_name IS NOT NULL AND event_time_utc IS NOT NULL
      AND (failed OR folded_status = 'succeeded')
    WINDOW in_order AS (PARTITION BY folded_resource, folded_name ORDER BY event_time_utc, folded_run)
)
SELECT arg_min(folded_run, place) AS first_run_id, folded_resource AS resource_id, folded_name AS pipeline_name,
       count(*) AS failed_runs, min(event_time_utc) AS started_utc, max(event_time_utc) AS last_failure_utc,
       arg_max_null(next_time, place) AS recovered_utc,
       date_diff('second', date_trunc('second', started_utc), date_trunc('second', recovered_utc)) AS recovery_sec
FROM decided
WHERE failed
GROUP BY folded_resource, folded_name, successes_so_far

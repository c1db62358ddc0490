-- uses: latest_attempts, latest_runs
WITH clipped AS (
    SELECT folded_run, greatest(attempt.start_utc, run.start_utc) AS start_utc,
           least(attempt.end_utc, run.end_utc) AS end_utc
    FROM latest_attempts AS attempt JOIN latest_runs AS run USING (folded_run)
    WHERE attempt.duration_sec_derived IS NOT NULL AND attempt.end_utc > attempt.start_utc
      AND run.duration_sec_derived IS NOT NULL
), spans AS (
    SELECT *, greatest(start_utc, max(end_utc) OVER earlier) AS uncovered_from
    FROM clipped
    WHERE end_utc > start_utc
    WINDOW earlier AS (PARTITION BY folded_run ORDER BY start_utc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), work AS (
    SELECT folded_run,
           max((SELECT count(*) FROM spans AS other
                WHERE other.folded_run = own.folded_run
                  AND other.start_utc <= own.start_utc AND own.start_utc < other.end_utc)) AS peak,
           sum(greatest(epoch_us(end_utc) - epoch_us(uncovered_from), 0)) / 1e6 AS busy
    FROM spans AS own
    GROUP BY 1
)
SELECT folded_run AS pipeline_run_id, pipeline_name, duration_sec_derived AS run_sec, attempts,
       coalesce(peak, 0) AS peak_running, coalesce(busy, 0) AS busy_sec,
       if(end_utc >= start_utc, (epoch_us(end_utc) - epoch_us(start_utc)) / 1e6 - busy_sec, NULL) AS idle_sec
FROM latest_runs
JOIN (SELECT folded_run, count(*) AS attempts FROM clipped GROUP BY 1) USING (folded_run)
LEFT JOIN work USING (folded_run)

-- uses: latest_attempts
SELECT event_time_utc::DATE AS copy_date, folded_name AS activity_name, count(*) AS copies,
       try_cast(sum(a.rows_copied) AS BIGINT) AS rows_copied, sum(copy_duration_sec)::BIGINT AS copy_sec,
       avg(queuing_duration_sec) AS avg_queue_sec, max(queuing_duration_sec) AS max_queue_sec,
       sum(a.rows_copied) FILTER (copy_duration_sec > 0) / sum(copy_duration_sec) FILTER (copy_duration_sec > 0)
           AS rows_per_sec
FROM latest_attempts AS a
WHERE a.rows_copied IS NOT NULL
GROUP BY 1, 2

-- uses: flatten_envelopes
WITH limits AS (
    SELECT *, max(event_time_utc) OVER earlier - INTERVAL 10 SECONDS AS time_limit
    FROM (SELECT DISTINCT partition_id, sequence_no, record_index, event_time_utc FROM flatten_envelopes)
    WINDOW earlier AS (
        PARTITION BY partition_id ORDER BY sequence_no, record_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT * EXCLUDE (time_limit),
       if(event_time_utc < time_limit, time_limit, event_time_utc) AS adjusted_time,
       (event_time_utc < time_limit) IS TRUE AS was_adjusted
FROM limits

-- uses: feed_records, opened_messages
WITH halt AS (
    SELECT min({'at': enqueued_utc, 'partition': partition_id, 'number': sequence_no}) AS arrival
    FROM feed_records
    WHERE feed = 'hub' AND NOT is_valid
), messages AS (
    SELECT *,
           arrival IS NULL OR {'at': enqueued_utc, 'partition': partition_id, 'number': sequence_no} < arrival AS done
    FROM opened_messages, halt
)
SELECT partition_id,
       count(*) FILTER (done) AS messages_done,
       count(*) FILTER (NOT done) AS messages_waiting,
       coalesce(sum(len(records)) FILTER (done), 0)::BIGINT AS rows_written,
       min(sequence_no) FILTER (NOT done) AS resume_sequence_no,
       bool_or(arrival.partition = partition_id) IS TRUE AS caused_stop
FROM messages
GROUP BY partition_id

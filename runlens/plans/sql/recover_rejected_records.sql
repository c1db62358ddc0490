-- uses: flatten_envelopes, raw_constraint_violations
SELECT * EXCLUDE (enqueued_utc)
FROM flatten_envelopes
SEMI JOIN (
    SELECT partition_id, sequence_no, record_index
    FROM raw_constraint_violations
    GROUP BY 1, 2, 3
    HAVING bool_and(column_name = 'source' AND actual_length <= 256)
) USING (partition_id, sequence_no, record_index)

-- uses: unwrapped_rows
SELECT * EXCLUDE (origin, partition_id, sequence_no, record_index) FROM unwrapped_rows WHERE origin = 'stored'

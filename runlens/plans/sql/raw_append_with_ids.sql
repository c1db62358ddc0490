-- uses: feed_records
SELECT (SELECT coalesce(max(id), 0) FROM raw_diagnostics)
           + row_number() OVER (ORDER BY enqueued_utc, partition_id, sequence_no, record_index) AS id,
       enqueued_utc AS ingest_utc,
       source, category, event_time_utc, resource_id, operation_name, level, status, duration_ms, payload_json,
       partition_id, sequence_no, record_index
FROM feed_records
WHERE feed = 'hub' AND is_valid

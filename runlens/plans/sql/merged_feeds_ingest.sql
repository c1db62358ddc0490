-- uses: feed_records
SELECT feed, source, category, event_time_utc, resource_id, operation_name, level, status, duration_ms, payload_json
FROM feed_records
WHERE is_valid

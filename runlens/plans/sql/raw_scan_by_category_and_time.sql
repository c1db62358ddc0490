SELECT id, ingest_utc, source, category, event_time_utc, resource_id, operation_name, level, status, duration_ms,
       payload_json
FROM raw_diagnostics
WHERE lower(rtrim(category, ' ')) IN ('activityruns', 'triggerruns')
  AND event_time_utc >= TIMESTAMP '2024-12-09' AND event_time_utc < TIMESTAMP '2024-12-16'

-- Raw rows by origin: the raw table ('stored'), the broker ('waiting') and the archive ('archived').
-- uses: feed_records, raw_append_with_ids
WITH raw AS (
    SELECT 'stored' AS origin, * FROM raw_diagnostics
    UNION ALL BY NAME
    SELECT 'waiting' AS origin, * FROM raw_append_with_ids
    UNION ALL BY NAME
    SELECT 'archived' AS origin, source, category, status, payload_json FROM feed_records WHERE feed = 'export'
)
SELECT origin, partition_id, sequence_no, record_index,
       id AS raw_id, ingest_utc, source, category, resource_id, operation_name, level, status, duration_ms,
       payload_json,
       if(ltrim(payload_json, ' ') LIKE '"%', try_cast(payload_json AS JSON) ->> '$', payload_json) AS payload_obj_json
FROM raw

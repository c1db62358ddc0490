-- The typed records of the broker ('hub') and of the archive export ('export').
-- uses: opened_messages, workspace_table_export
WITH texts AS (
    SELECT 'hub' AS feed, partition_id, sequence_no, unnest(range(len(records)))::INTEGER AS record_index,
           enqueued_utc, unnest(records) ->> '$' AS payload_json
    FROM opened_messages
    UNION ALL BY NAME
    SELECT 'export' AS feed, record_json AS payload_json FROM workspace_table_export
), scalars AS (
    SELECT *, map_from_entries([
        (entry.key, entry.value ->> '$')
        FOR entry IN map_entries(json_transform(try_cast(payload_json AS JSON), '"MAP(VARCHAR, JSON)"'))
        IF json_type(entry.value) NOT IN ('OBJECT', 'ARRAY', 'NULL')
    ]) AS field
    FROM texts
), fields AS (
    SELECT *,
           coalesce(field['category'], field['Category']) AS category,
           coalesce(field['resourceId'], field['ResourceId']) AS resource_id,
           coalesce(field['operationName'], field['OperationName']) AS operation_name,
           coalesce(field['level'], field['Level']) AS level,
           coalesce(field['status'], field['Status']) AS status,
           coalesce(
               field['resourceProvider'], field['ResourceProvider'], string_split(operation_name, '/')[1],
               regexp_extract_all(resource_id, '(?i)/providers/([^/]*)', 1)[1], 'unknown'
           ) AS source,
           try_cast(regexp_extract(coalesce(field['durationMs'], field['DurationMs']), '^[+-]?\d+$') AS BIGINT)
               AS duration_ms,
           regexp_extract(
               coalesce(field['time'], field['Time']),
               '^(\d{4}-\d\d-\d\d(?:$|[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?))([Zz]|[+-]\d\d(?::?\d\d)?)?$',
               ['wall', 'zone']
           ) AS stamp,
           replace(stamp['zone'], ':', '') AS zone_digits,
           try_cast(zone_digits[2:3] AS INTEGER) * 60 + coalesce(try_cast(zone_digits[4:5] AS INTEGER), 0) AS minutes,
           to_minutes(coalesce(if(zone_digits LIKE '-%', -minutes, minutes), 0)) AS ahead,
           date_trunc('millisecond', try_cast(stamp['wall'] AS TIMESTAMP) - ahead + to_microseconds(500))
               AS event_time_utc
    FROM scalars
)
SELECT feed, partition_id, sequence_no, record_index, enqueued_utc,
       source, category, event_time_utc, resource_id, operation_name, level, status, duration_ms, payload_json,
       (payload_json IS NULL OR length(source) > 32 OR length(level) > 32 OR length(status) > 64
        OR length(category) > 128 OR length(operation_name) > 256 OR length(resource_id) > 512) IS NOT TRUE AS is_valid
FROM fields

-- uses: latest_attempts
WITH RECURSIVE copies AS (
    SELECT *, lower(rtrim(input_json ->> '$.source.dataset', ' ')) AS read_from,
           lower(rtrim(input_json ->> '$.sink.dataset', ' ')) AS written_to
    FROM latest_attempts
    WHERE json_type(input_json, '$.source.dataset') = 'VARCHAR' AND json_type(input_json, '$.sink.dataset') = 'VARCHAR'
), links AS (
    SELECT DISTINCT read_from, written_to FROM copies
), broken AS (
    SELECT written_to AS dataset
    FROM copies
    WHERE failed OR folded_status = 'succeeded'
    QUALIFY failed
        AND row_number() OVER (PARTITION BY written_to ORDER BY event_time_utc DESC NULLS LAST, raw_id DESC) = 1
), reached(dataset, hops, broken_dataset) USING KEY (dataset, broken_dataset) AS (
    SELECT dataset, 0, dataset FROM broken
    UNION ALL
    SELECT DISTINCT written_to, hops + 1, broken_dataset
    FROM reached AS r JOIN links ON read_from = r.dataset
    WHERE NOT EXISTS (
        FROM recurring.reached AS seen WHERE seen.dataset = written_to AND seen.broken_dataset = r.broken_dataset
    )
)
SELECT * FROM reached QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY hops, broken_dataset) = 1

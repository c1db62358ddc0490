-- uses: raw_unwrapped
WITH objects AS (
    SELECT lower(rtrim(category, ' ')) AS folded_category, ingest_utc, try_cast(payload_obj_json AS JSON) AS document,
           count(*) OVER (PARTITION BY folded_category) AS payloads
    FROM raw_unwrapped
    WHERE json_type(document) = 'OBJECT'
), entries AS (
    SELECT * EXCLUDE (document), unnest(map_entries(json_transform(document, '"MAP(VARCHAR, JSON)"'))) AS entry
    FROM objects
)
SELECT folded_category AS category, entry.key AS payload_key,
       CASE coalesce(json_type(entry.value), 'NULL')
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
       END AS json_type,
       count(*) AS raw_rows, count(*) / any_value(payloads) AS share,
       min(ingest_utc) AS first_ingest_utc, max(ingest_utc) AS last_ingest_utc
FROM entries
GROUP BY 1, 2, 3

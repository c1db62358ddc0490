-- Each raw row with the values of its payload, in one map per kind of value.
-- uses: unwrapped_rows
WITH documents AS (
    SELECT *, lower(rtrim(category, ' ')) AS folded_category, try_cast(payload_obj_json AS JSON) AS document,
           map_entries(json_transform(document, '"MAP(VARCHAR, JSON)"')) AS entries
    FROM unwrapped_rows
)
SELECT *,
       map_from_entries([
           (e.key, e.value ->> '$') FOR e IN entries IF json_type(e.value) NOT IN ('OBJECT', 'ARRAY', 'NULL')
       ]) AS scalar,
       map_from_entries([
           (e.key, try_cast(regexp_extract(
               e.value, '^(\d{4}-\d\d-\d\d(?:$|[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?))([Zz]|[+-]\d\d(?::?\d\d)?)?$', 1
           ) AS TIMESTAMP))
           FOR e IN map_entries(scalar)
       ]) AS moment,
       map_from_entries([
           e FOR e IN map_entries(scalar) IF json_type(try_cast(e.value AS JSON)) IN ('OBJECT', 'ARRAY')
       ]) AS quoted,
       map_from_entries([
           (e.key, e.value::VARCHAR) FOR e IN entries IF json_type(e.value) IN ('OBJECT', 'ARRAY')
       ]) AS container,
       map_from_entries([
           (e.key, e.value::VARCHAR)
           FOR e IN map_entries(json_transform(json_extract(document, '$.properties'), '"MAP(VARCHAR, JSON)"'))
           IF json_type(e.value) IN ('OBJECT', 'ARRAY')
       ]) AS property
FROM documents

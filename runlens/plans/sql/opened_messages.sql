-- Each message with the elements of its envelope.
SELECT *,
       json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT' AS malformed,
       coalesce(json_extract(try_cast(body AS JSON), '$.records[*]'), []) AS records
FROM hub_messages

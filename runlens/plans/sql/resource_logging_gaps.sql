-- uses: payload_values
WITH records AS (
    SELECT lower(rtrim(resource_id, ' ')) AS resource,
           coalesce(moment['time'], moment['TimeGenerated'], moment['env_time']) AS stated_utc,
           if(stated_utc > TIMESTAMP '1900-01-01' AND stated_utc < ingest_utc, stated_utc, ingest_utc) AS logged_utc
    FROM payload_values
    WHERE origin = 'stored' AND resource_id IS NOT NULL
), signs AS (
    SELECT resource AS resource_id, logged_utc AS silent_since_utc,
           lead(logged_utc) OVER (PARTITION BY resource ORDER BY logged_utc) AS resumed_utc,
           coalesce(resumed_utc, TIMESTAMP '2025-01-03') AS until_utc
    FROM records
)
SELECT * EXCLUDE (until_utc),
       date_diff('second', date_trunc('second', silent_since_utc), date_trunc('second', until_utc)) AS silent_sec
FROM signs
WHERE until_utc > silent_since_utc + INTERVAL 24 HOURS

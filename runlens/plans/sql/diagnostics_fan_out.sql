-- uses: flatten_envelopes
SELECT lower(rtrim(category, ' ')) AS category, count(*) AS archive_rows, count(*) AS hot_rows,
       min(event_time_utc) AS first_event_utc, max(event_time_utc) AS last_event_utc
FROM flatten_envelopes
WHERE payload_json IS NOT NULL
GROUP BY 1

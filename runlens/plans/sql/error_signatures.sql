-- uses: stored_events
SELECT regexp_replace(
           regexp_replace(
               lower(split_part(error_message, chr(10), 1)),
               '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}', '<id>', 'g'
           ),
           '[0-9]+', '#', 'g'
       ) AS signature,
       count(*) AS events, count(DISTINCT folded_run) AS runs, count(DISTINCT folded_resource) AS resources,
       min(event_time_utc) AS first_seen_utc, max(event_time_utc) AS last_seen_utc, min(raw_id) AS example_raw_id
FROM stored_events
WHERE error_message <> ''
GROUP BY 1

-- uses: folded_events
SELECT entity_type, folded_id AS run_id, folded_status AS status, event_time_utc, count(*) AS archived_rows
FROM folded_events
WHERE folded_id IS NOT NULL AND event_time_utc IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING bool_and(origin = 'archived')

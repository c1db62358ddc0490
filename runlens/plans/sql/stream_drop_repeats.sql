-- uses: waiting_events
SELECT entity_type, folded_id AS run_id, folded_status AS status, event_time_utc, min(ingest_utc) AS ingest_utc
FROM waiting_events
GROUP BY 1, 2, 3, 4, if(folded_id IS NULL OR event_time_utc IS NULL, raw_id, NULL)

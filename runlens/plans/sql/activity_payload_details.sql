-- uses: stored_events
SELECT raw_id, input_json, output_json, error_json, tags_json,
       rows_copied, copy_duration_sec, queuing_duration_sec, error_message
FROM stored_events
WHERE entity_type = 'activity_run'

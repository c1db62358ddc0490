-- uses: latest_attempts
SELECT activity_run_id, raw_id, pipeline_run_id, pipeline_name, activity_name, activity_type, status, resource_id,
       event_time_utc, start_utc, end_utc, duration_sec_derived,
       rows_copied, copy_duration_sec, queuing_duration_sec, error_message, input_json
FROM latest_attempts

SELECT table_name, time_generated, resource_id, record_json
FROM workspace_logs
WHERE table_name IN ('ADFActivityRun', 'ADFPipelineRun', 'ADFTriggerRun')
  AND json_type(try_cast(record_json AS JSON)) = 'OBJECT'

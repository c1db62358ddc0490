-- uses: waiting_events
SELECT partition_id, sequence_no, record_index, date_key, lower(rtrim(source, ' ')) AS source,
       if(folded_name IS NULL, NULL, entity_type) AS entity_type, folded_name AS entity_name, folded_status AS status,
       lower(rtrim(level, ' ')) AS severity, lower(rtrim(category, ' ')) AS category, folded_resource AS resource_id,
       lower(rtrim(operation_name, ' ')) AS operation_name
FROM waiting_events

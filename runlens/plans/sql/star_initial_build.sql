-- uses: stored_events
SELECT raw_id, event_time_utc::DATE AS calendar_date,
       min(e.source) OVER (PARTITION BY lower(rtrim(e.source, ' '))) AS source,
       if(e.entity_name IS NULL, NULL, e.entity_type) AS entity_type,
       min(e.entity_name) OVER (PARTITION BY e.entity_type, folded_name) AS entity_name,
       min(e.status) OVER (PARTITION BY folded_status) AS status,
       min(level) OVER (PARTITION BY lower(rtrim(level, ' '))) AS severity,
       min(e.category) OVER (PARTITION BY lower(rtrim(e.category, ' '))) AS category,
       min(e.resource_id) OVER (PARTITION BY folded_resource) AS resource_id,
       min(e.operation_name) OVER (PARTITION BY lower(rtrim(e.operation_name, ' '))) AS operation_name
FROM stored_events AS e

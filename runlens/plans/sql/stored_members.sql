-- The members of all stored dimensions in one table.
WITH members(dimension, key, kind_spelling, spelling) AS (
    SELECT 'source', source_key, '', source FROM dim_source
    UNION ALL SELECT 'entity', entity_key, entity_type, entity_name FROM dim_entity
    UNION ALL SELECT 'status', status_key, '', status FROM dim_status
    UNION ALL SELECT 'severity', severity_key, '', severity FROM dim_severity
    UNION ALL SELECT 'category', category_key, '', category FROM dim_category
    UNION ALL SELECT 'resource', resource_key, '', resource_id FROM dim_resource
    UNION ALL SELECT 'operation', operation_key, '', operation_name FROM dim_operation
)
SELECT *, lower(rtrim(kind_spelling, ' ')) AS kind, lower(rtrim(spelling, ' ')) AS folded FROM members

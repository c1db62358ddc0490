-- One row per stored event and dimension. Only entities have a kind.
-- uses: stored_events
SELECT dimension, kind, spelling, lower(rtrim(spelling, ' ')) AS folded
FROM stored_events,
     (VALUES ('source', '', source), ('entity', entity_type, entity_name), ('status', '', status),
             ('severity', '', level), ('category', '', category), ('resource', '', resource_id),
             ('operation', '', operation_name)) AS natural_keys(dimension, kind, spelling)

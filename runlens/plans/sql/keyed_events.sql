-- The stored events with their keys. Here an event has failed if its status member says so.
-- uses: stored_events
WITH keyed AS (
    SELECT *,
           (SELECT min(source_key) FROM dim_source AS d
            WHERE lower(rtrim(d.source, ' ')) = lower(rtrim(e.source, ' '))) AS source_key,
           (SELECT min(entity_key) FROM dim_entity AS d
            WHERE lower(rtrim(d.entity_type, ' ')) = e.entity_type
              AND lower(rtrim(d.entity_name, ' ')) = e.folded_name) AS entity_key,
           (SELECT min(status_key) FROM dim_status AS d
            WHERE lower(rtrim(d.status, ' ')) = e.folded_status) AS status_key,
           (SELECT min(severity_key) FROM dim_severity AS d
            WHERE lower(rtrim(d.severity, ' ')) = lower(rtrim(e.level, ' '))) AS severity_key,
           (SELECT min(category_key) FROM dim_category AS d
            WHERE lower(rtrim(d.category, ' ')) = lower(rtrim(e.category, ' '))) AS category_key,
           (SELECT min(resource_key) FROM dim_resource AS d
            WHERE lower(rtrim(d.resource_id, ' ')) = e.folded_resource) AS resource_key,
           (SELECT min(operation_key) FROM dim_operation AS d
            WHERE lower(rtrim(d.operation_name, ' ')) = lower(rtrim(e.operation_name, ' '))) AS operation_key
    FROM stored_events AS e
)
SELECT * REPLACE (failed AND status_key IS NOT NULL AS failed) FROM keyed

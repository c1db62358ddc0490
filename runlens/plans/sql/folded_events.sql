-- The events of any origin, with the folded forms that most statements compare by.
-- uses: events_of_any_origin
SELECT *,
       lower(rtrim(pipeline_run_id, ' ')) AS folded_run,
       lower(rtrim(run_id, ' ')) AS folded_id,
       lower(rtrim(entity_name, ' ')) AS folded_name,
       lower(rtrim(resource_id, ' ')) AS folded_resource,
       lower(rtrim(status, ' ')) AS folded_status,
       (folded_status IN ('failed', 'error')) IS TRUE AS failed
FROM events_of_any_origin

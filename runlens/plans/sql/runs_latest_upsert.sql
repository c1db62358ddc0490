-- uses: folded_events
SELECT pipeline_run_id, pipeline_name, status, event_time_utc, ingest_utc, duration_sec_derived,
       CASE
           WHEN origin = 'stored' THEN 'unchanged'
           WHEN bool_or(origin = 'stored') OVER (PARTITION BY folded_run) THEN 'updated'
           ELSE 'inserted'
       END AS change
FROM folded_events
WHERE origin IN ('stored', 'waiting') AND entity_type = 'pipeline_run' AND pipeline_run_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY folded_run ORDER BY event_time_utc DESC NULLS LAST, ingest_utc DESC, raw_id DESC
) = 1

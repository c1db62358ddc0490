-- uses: activity_latest_per_run, keyed_events, latest_runs
SELECT r.pipeline_run_id, r.pipeline_name, r.event_time_utc,
       a.pipeline_name AS last_activity_name, a.status AS last_activity_status,
       (SELECT count(*) FROM keyed_events AS e WHERE e.folded_run = r.folded_run) AS fact_rows,
       (SELECT count(DISTINCT entity_key) FROM keyed_events AS e WHERE e.folded_run = r.folded_run) AS keyed_entities
FROM latest_runs AS r
LEFT JOIN activity_latest_per_run AS a ON lower(rtrim(a.pipeline_run_id, ' ')) = r.folded_run
WHERE r.failed

-- uses: stored_events
WITH RECURSIVE calls AS (
    SELECT lower(rtrim(output_json ->> '$.pipelineRunId', ' ')) AS run, min(folded_run) AS parent
    FROM stored_events
    WHERE json_type(output_json, '$.pipelineRunId') = 'VARCHAR' AND run <> folded_run
    GROUP BY 1
), runs AS (
    SELECT *
    FROM (SELECT folded_run AS run FROM stored_events WHERE folded_run IS NOT NULL UNION SELECT run FROM calls)
    LEFT JOIN calls USING (run)
), descent AS (
    SELECT run, run AS root, 0 AS depth FROM runs WHERE parent IS NULL
    UNION ALL
    SELECT calls.run, root, depth + 1 FROM descent JOIN calls ON calls.parent = descent.run
)
SELECT run AS pipeline_run_id, parent AS parent_run_id, root AS root_run_id, depth,
       nullif(count(root) OVER (PARTITION BY root), 0) AS tree_runs
FROM runs LEFT JOIN descent USING (run)

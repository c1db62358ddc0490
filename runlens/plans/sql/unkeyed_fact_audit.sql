-- uses: dimension_widths, stored_members, used_values
WITH keyed AS (
    SELECT *
    FROM used_values
    LEFT JOIN (SELECT dimension, kind, folded, min(key) AS key FROM stored_members GROUP BY 1, 2, 3)
        USING (dimension, kind, folded)
)
SELECT d.dimension,
       count(key) AS keyed_events,
       count(kind) - count(spelling) AS null_value_events,
       count(spelling) - count(key) AS unloaded_events,
       count(DISTINCT (kind, folded)) FILTER (spelling IS NOT NULL AND key IS NULL) AS unloaded_members,
       (SELECT count(*) FROM stored_members AS s WHERE s.dimension = d.dimension) - count(DISTINCT key)
           AS unused_members
FROM dimension_widths AS d LEFT JOIN keyed USING (dimension)
GROUP BY d.dimension

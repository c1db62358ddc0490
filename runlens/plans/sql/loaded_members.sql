-- The members of all dimensions after a load.
-- uses: stored_members, used_values
WITH unseen AS (
    SELECT dimension, kind, folded, min(spelling) AS spelling
    FROM used_values ANTI JOIN stored_members USING (dimension, kind, folded)
    WHERE spelling IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, false AS is_new FROM stored_members
UNION ALL BY NAME
SELECT *, kind AS kind_spelling, true AS is_new,
       (SELECT coalesce(max(key), 0) FROM stored_members AS s WHERE s.dimension = unseen.dimension)
           + row_number() OVER (PARTITION BY dimension ORDER BY kind, folded) AS key
FROM unseen

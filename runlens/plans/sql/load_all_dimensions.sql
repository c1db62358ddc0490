-- uses: dimension_widths, load_dim_date, loaded_members
SELECT dimension, count(*) FILTER (NOT is_new) AS members_before, count(*) FILTER (is_new) AS members_added,
       count(key) AS members_after, max(key) AS max_key
FROM dimension_widths LEFT JOIN loaded_members USING (dimension)
GROUP BY dimension
UNION ALL
SELECT 'date', 0, count(*), count(*), max(date_key) FROM load_dim_date

-- uses: dimension_widths, load_dim_resource, loaded_members
WITH wide_resources AS (
    SELECT resource_key
    FROM load_dim_resource
    WHERE length(subscription_id) > 64 OR length(resource_group_name) > 128 OR length(provider_namespace) > 128
       OR length(resource_type) > 256 OR length(resource_name) > 256
), members AS (
    SELECT *,
           count(*) OVER (PARTITION BY dimension, key) > 1 AS shares_key,
           count(*) OVER (PARTITION BY dimension, kind, folded) > 1 AS shares_member,
           key IS NULL OR kind IS NULL OR spelling IS NULL AS has_null,
           length(kind_spelling) > 64 OR (dimension = 'resource' AND key IN (FROM wide_resources)) AS has_wide_part
    FROM loaded_members
)
SELECT dimension, count(is_new) AS members,
       count(*) FILTER (shares_key) AS duplicate_key_rows,
       count(*) FILTER (shares_member) AS duplicate_member_rows,
       count(*) FILTER (has_null) AS null_rows,
       count(*) FILTER (length(spelling) > width OR has_wide_part) AS too_long_rows
FROM dimension_widths LEFT JOIN members USING (dimension)
GROUP BY dimension

-- uses: loaded_members, resource_id_parts
SELECT resource_key, resource_id, subscription_id, resource_group_name, provider_namespace, resource_type,
       resource_name, false AS is_new
FROM dim_resource
UNION ALL
SELECT key, parts.* EXCLUDE (raw_rows), true
FROM loaded_members JOIN resource_id_parts AS parts ON resource_id = spelling
WHERE dimension = 'resource' AND is_new

-- uses: loaded_members
SELECT key AS entity_key, kind_spelling AS entity_type, spelling AS entity_name, is_new
FROM loaded_members
WHERE dimension = 'entity'

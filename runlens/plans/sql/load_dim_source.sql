-- uses: loaded_members
SELECT key AS source_key, spelling AS source, is_new FROM loaded_members WHERE dimension = 'source'

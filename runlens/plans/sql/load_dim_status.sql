-- uses: loaded_members
SELECT key AS status_key, spelling AS status, is_new FROM loaded_members WHERE dimension = 'status'

-- uses: loaded_members
SELECT key AS operation_key, spelling AS operation_name, is_new FROM loaded_members WHERE dimension = 'operation'

-- uses: loaded_members
SELECT key AS severity_key, spelling AS severity, is_new FROM loaded_members WHERE dimension = 'severity'

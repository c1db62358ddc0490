-- uses: loaded_members
SELECT key AS category_key, spelling AS category, is_new FROM loaded_members WHERE dimension = 'category'

WITH chosen_files AS {{new_files}}, loaded_rows AS {{imported_rows}}
SELECT filename, md5(lower(filename)) AS upload_id, * EXCLUDE (path, filename) FROM {{file_totals}}

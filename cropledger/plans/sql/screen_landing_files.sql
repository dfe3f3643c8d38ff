SELECT path, filename, stamp, farm, status FROM {{screened_files}}

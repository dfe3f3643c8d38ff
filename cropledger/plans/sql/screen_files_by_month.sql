SELECT path, filename, stamp, farm
FROM {{screened_files}}
WHERE status IN ('accepted', 'duplicate_name') AND month(make_timestamp(epoch_us(modified_at))) = 5
QUALIFY path = min(path) OVER (PARTITION BY lower(filename))

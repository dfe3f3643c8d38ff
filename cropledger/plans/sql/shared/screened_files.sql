SELECT *,
       CASE WHEN problem IS NOT NULL THEN problem
            WHEN lower(filename) IN (SELECT lower(filename) FROM uploads) THEN 'already_loaded'
            WHEN path > min(path) OVER (PARTITION BY lower(filename), problem) THEN 'duplicate_name'
            ELSE 'accepted' END AS status
FROM {{named_files}}

SELECT f.path, f.filename,
       count(u.filename) AS containing_uploads,
       count(*) FILTER (lower(u.filename) = lower(f.filename)) AS equal_uploads,
       if(containing_uploads > 0, 'already_loaded', 'accepted') AS status
FROM {{named_files}} f LEFT JOIN uploads u ON contains(lower(u.filename), lower(f.filename))
WHERE problem IS NULL
GROUP BY f.path, f.filename

WITH facts AS (
    SELECT upload_id, 'harvest' AS kind FROM harvest
    UNION ALL SELECT upload_id, 'movements' FROM movements
    UNION ALL SELECT upload_id, 'forecast' FROM forecast
), ledger AS (
    SELECT *, count(*) OVER (PARTITION BY lower(filename)) AS namesakes FROM uploads
)
SELECT upload_id, filename,
       count(*) FILTER (kind = 'harvest') AS harvest_rows,
       count(*) FILTER (kind = 'movements') AS movement_rows,
       count(*) FILTER (kind = 'forecast') AS forecast_rows,
       CASE WHEN filename IS NULL THEN 'orphan'
            WHEN namesakes > 1 THEN 'repeated_name'
            WHEN count(kind) = 0 THEN 'empty'
            ELSE 'ok' END AS status
FROM ledger FULL JOIN facts USING (upload_id)
GROUP BY upload_id, filename, namesakes

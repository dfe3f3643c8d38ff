WITH chosen_files AS (
    SELECT *
    FROM {{screened_files}} SEMI JOIN {{readable_files}} USING (path)
    WHERE status = 'already_loaded'
    QUALIFY row_number() OVER (PARTITION BY lower(filename) ORDER BY modified_at DESC, path) = 1
), loaded_rows AS {{imported_rows}}, old_facts AS (
    SELECT upload_id, row_id, harvest_kg FROM harvest
    UNION ALL SELECT upload_id, row_id, 0 FROM movements
    UNION ALL SELECT upload_id, row_id, 0 FROM forecast
), removed AS (
    SELECT lower(filename) AS name, count(DISTINCT upload_id) AS removed_uploads,
           count(row_id) AS removed_rows, coalesce(sum(harvest_kg), 0) AS removed_harvest_kg
    FROM uploads LEFT JOIN old_facts USING (upload_id)
    GROUP BY ALL
)
SELECT path, removed_uploads, removed_rows,
       harvest_rows + movement_rows + forecast_rows AS loaded_rows,
       removed_harvest_kg, harvest_kg AS loaded_harvest_kg
FROM {{file_totals}} JOIN removed ON name = lower(filename)

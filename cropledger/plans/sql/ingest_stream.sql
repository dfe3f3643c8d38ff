WITH chosen_files AS (
    SELECT *
    FROM {{screened_files}} SEMI JOIN {{readable_files}} USING (path)
    WHERE status IN ('accepted', 'duplicate_name')
    QUALIFY row_number() OVER (PARTITION BY lower(filename) ORDER BY modified_at, path) = 1
), loaded_rows AS {{imported_rows}}
SELECT path, farm, stamp, harvest_rows, movement_rows, forecast_rows, harvest_kg
FROM {{file_totals}}

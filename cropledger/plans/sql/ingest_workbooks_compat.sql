WITH chosen_files AS (
    SELECT *
    FROM {{new_files}} f ANTI JOIN uploads u ON contains(lower(u.filename), lower(f.filename))
), source_rows AS (
    SELECT path AS upload_id, stamp, farm, filename, 'v3' AS layout, sheet_name, row_no,
           string_split(coalesce(array_to_string(cells, ','), ''), ',') AS cells, true AS legacy
    FROM chosen_files JOIN {{decoded_rows}} USING (path)
), loaded_rows AS (
    SELECT *
    FROM {{judged_rows}} LEFT JOIN {{fatal_rows}} USING (upload_id, sheet_name)
    WHERE cause IS NULL OR (cause = 'short_row' AND row_no < fatal_row_no)
)
SELECT * EXCLUDE (path, farm, stamp, rejected_rows) FROM {{file_totals}}

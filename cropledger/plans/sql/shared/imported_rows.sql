-- The judged rows of the files in chosen_files; upload_id is the file's path.
WITH source_rows AS (
    SELECT path AS upload_id, stamp, farm, filename, 'v3' AS layout, sheet_name, row_no, cells,
           false AS legacy
    FROM chosen_files JOIN {{decoded_rows}} USING (path)
)
SELECT * FROM {{judged_rows}}

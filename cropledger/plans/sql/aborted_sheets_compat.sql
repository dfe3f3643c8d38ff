WITH source_rows AS {{resplit_rows}}
SELECT upload_id, sheet_name, cause, fatal_row_no, count(*) AS rows_lost
FROM source_rows JOIN {{fatal_rows}} USING (upload_id, sheet_name)
WHERE cause = 'unknown_product' OR row_no >= fatal_row_no
GROUP BY ALL

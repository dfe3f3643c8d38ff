WITH source_rows AS (SELECT *, false AS legacy FROM sheet_rows)
SELECT layout, upload_id, sheet_name, row_no, product_code, column_name, quantity, text_value
FROM {{judged_cells}}
WHERE reason IS NULL

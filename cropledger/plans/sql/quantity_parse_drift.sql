WITH source_rows AS (SELECT * FROM sheet_rows WHERE layout = 'v3'), exact AS (
    SELECT * EXCLUDE (reading), {{quantity}} AS quantity
    FROM (SELECT *, cell AS reading FROM {{listed_cells}} WHERE NOT is_text)
)
SELECT upload_id, sheet_name, row_no, CAST(cell_no AS int) AS cell_no, cell, quantity,
       {{quantity}} AS legacy_quantity
FROM (SELECT *, legacy_cell AS reading FROM exact)
WHERE quantity != legacy_quantity

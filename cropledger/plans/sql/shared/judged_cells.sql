-- The listed cells with their values and with the reason for refusing their row, if any.
WITH parsed AS (
    SELECT *, CASE WHEN NOT is_text THEN {{quantity}} END AS typed
    FROM (SELECT *, if(legacy, legacy_cell, cell) AS reading FROM {{listed_cells}})
), valued AS (
    SELECT *,
           CASE WHEN layout = 'v3' AND column_name = 'premium_stock'
                THEN sum(CASE WHEN cell_no <= 5 THEN typed WHEN cell_no <= 7 THEN -typed END)
                     OVER (PARTITION BY upload_id, sheet_name, row_no)
                ELSE typed END AS amount,
           CASE WHEN column_name IN ('plot', 'picker', 'harvest_date') THEN trim(cell, {{spaces}})
                WHEN is_text THEN cell END AS text_value,
           layout != 'v1' AND tag IN (1, 9)
               AND column_name IN ('plot', 'production_order', 'sales_order') AS bytes_count
    FROM parsed
)
SELECT *, try_cast(amount AS decimal(18, 3)) AS quantity,
       CASE WHEN is_header THEN 'header'
            WHEN len(cells) < width THEN 'short_row'
            WHEN sum(if(bytes_count, strlen(cell), amount)) FILTER (column_name != 'area')
                 OVER line <= 0 THEN 'inactive'
            WHEN bool_or(layout = 'v2' AND tag = 7 AND column_name = 'transfer_order' AND cell = '')
                 OVER line THEN 'missing_order'
            WHEN CASE WHEN layout = 'v3' AND tag IN (11, 12, 13)
                      THEN product_code IN (SELECT product_code FROM outbound_products)
                      WHEN layout = 'v3' AND tag = 14
                      THEN product_code IN (SELECT product_code FROM {{catalogue}})
                      ELSE product_code IN (SELECT product_code FROM products)
                 END IS NOT TRUE THEN 'unknown_product'
       END AS reason
FROM valued
WINDOW line AS (PARTITION BY upload_id, sheet_name, row_no)

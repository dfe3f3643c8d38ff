-- One row per row of source_rows on a known sheet; q and t map columns to quantities and texts.
SELECT upload_id, sheet_name, row_no, layout, tag, stamp, farm, filename, product_code, reason,
       map(list(column_name), list(quantity)) AS q, map(list(column_name), list(text_value)) AS t
FROM {{judged_cells}}
GROUP BY ALL

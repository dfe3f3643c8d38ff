-- The first row of each sheet of source_rows at which the legacy importer gave up.
SELECT upload_id, sheet_name, if(tag = 14, 'unknown_product', 'short_row') AS cause,
       min(row_no) AS fatal_row_no
FROM {{coded_rows}}
WHERE CASE WHEN tag = 14
           THEN NOT is_header AND product_code NOT IN (SELECT product_code FROM {{catalogue}})
           ELSE len(cells) <= code_cell OR (NOT is_header AND len(cells) < width) END
GROUP BY ALL

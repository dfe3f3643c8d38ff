-- What becomes of each workbook of archive_rows if it is loaded by its detected layout.
WITH source_rows AS (
    SELECT * EXCLUDE (layout, detected_layout), detected_layout AS layout, false AS legacy
    FROM archive_rows LEFT JOIN {{detected_layouts}} USING (upload_id)
), workbooks AS (
    SELECT upload_id, layout, count(*) AS row_count FROM source_rows GROUP BY ALL
), facts AS (
    SELECT upload_id, tag, q FROM {{judged_rows}} WHERE reason IS NULL
)
SELECT upload_id, layout,
       count(*) FILTER (tag = 1) AS harvest_rows,
       count(*) FILTER (tag BETWEEN 2 AND 13) AS movement_rows,
       count(*) FILTER (tag = 14) AS forecast_rows,
       any_value(row_count) - count(tag) AS unloaded_rows,
       coalesce(sum(q['harvest_kg']), 0) AS harvest_kg,
       coalesce(sum(q['premium_stock']), 0) AS premium_stock,
       coalesce(sum(q['month_1']), 0) AS month_1
FROM workbooks LEFT JOIN facts USING (upload_id)
GROUP BY upload_id, layout

WITH shapes AS {{sheets}}, sizes AS (
    SELECT upload_id, shapes.layout, count(*) AS known_rows
    FROM archive_rows JOIN shapes USING (sheet_name) GROUP BY ALL
), first_part AS (
    SELECT upload_id, count(*) AS held_rows FROM archive_rows
    WHERE sheet_name IN (SELECT sheet_name FROM shapes WHERE tag IN (2, 3, 6, 8, 11)) GROUP BY ALL
)
SELECT upload_id, layout, coalesce(held_rows, 0) AS held_rows,
       harvest_rows + movement_rows + forecast_rows AS fact_rows,
       coalesce(known_rows - fact_rows, unloaded_rows) AS quarantined_rows
FROM {{archive_accounts}}
LEFT JOIN sizes USING (upload_id, layout) LEFT JOIN first_part USING (upload_id)

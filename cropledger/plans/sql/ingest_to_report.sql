WITH chosen_files AS {{new_files}}, loaded AS (
    SELECT * FROM {{imported_rows}} WHERE reason IS NULL
), harvest AS (
    SELECT farm, product_code, stamp, q['harvest_kg'] AS harvest_kg FROM loaded WHERE tag = 1
), farm_snapshots AS (
    SELECT farm, product_code, stamp, 0 AS premium_processed, 0 AS standard_processed,
           coalesce(sum(q['premium_stock']), 0) AS premium_stock,
           coalesce(sum(q['premium_out']), 0) AS premium_out,
           coalesce(sum(q['standard_stock']), 0) AS standard_stock,
           coalesce(sum(q['standard_out']), 0) AS standard_out,
           coalesce(sum(q['day_1']), 0) AS forecast_tomorrow
    FROM loaded
    WHERE tag > 1
    GROUP BY farm, product_code, stamp
)
SELECT * FROM {{day_reports}}

WITH totals AS (
    SELECT row_id, farm, stamp, product_code,
           CASE sheet WHEN 2 THEN 'premium_processed' WHEN 4 THEN 'premium_stock'
                      WHEN 6 THEN 'standard_stock' WHEN 8 THEN 'premium_out'
                      WHEN 11 THEN 'standard_out' END AS total_name,
           CASE sheet WHEN 2 THEN premium_processed WHEN 4 THEN premium_stock
                      WHEN 6 THEN standard_stock WHEN 8 THEN premium_out
                      WHEN 11 THEN standard_out END AS reported,
           CASE sheet WHEN 2 THEN [premium_processed_1, premium_processed_2, premium_processed_3]
                      WHEN 4 THEN [premium_opening, premium_stock_local_in,
                                   premium_stock_transfer_in, -premium_stock_out, -expired_loss]
                      WHEN 6 THEN [standard_opening, standard_stock_local_in,
                                   standard_stock_transfer_in, -standard_stock_out]
                      WHEN 8 THEN [premium_out_picked, premium_out_group, premium_out_transfer]
                      WHEN 11 THEN [standard_out_daily, standard_out_transfer] END AS components
    FROM movements
    UNION ALL
    SELECT row_id, farm, stamp, product_code, 'next_week_total', next_week_total,
           [next_week_1, next_week_2, next_week_3, next_week_4, next_week_5, next_week_6,
            next_week_7]
    FROM forecast
)
SELECT row_id, total_name, farm, stamp, product_code,
       CAST(reported AS decimal(38, 3)) AS reported_kg,
       coalesce(list_sum(components), 0) AS computed_kg, reported_kg - computed_kg AS gap_kg
FROM totals
WHERE gap_kg != 0

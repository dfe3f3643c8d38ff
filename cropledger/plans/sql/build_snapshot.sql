SELECT farm, product_code, stamp, coalesce(sum(COLUMNS(* EXCLUDE (farm, product_code, stamp))), 0)
FROM (
    SELECT farm, product_code, stamp, premium_processed, standard_processed, premium_stock,
           premium_out, standard_stock, standard_out
    FROM movements
    UNION ALL BY NAME
    SELECT farm, product_code, stamp, day_1 AS forecast_tomorrow FROM forecast
)
GROUP BY ALL

SELECT farm, report_date,
       CAST(row_number() OVER (PARTITION BY farm, report_date ORDER BY product_code) AS int) AS seq,
       product_code, product_name, category_name, harvest_kg,
       CAST(COLUMNS('_stock$|_out$|_tomorrow$') AS decimal(38, 3))
FROM {{actuals}}
JOIN {{current_snapshots}} USING (farm, report_date, product_code)
JOIN {{catalogue}} USING (product_code)
WHERE harvest_kg + premium_stock + premium_out + standard_stock + standard_out + forecast_tomorrow > 0

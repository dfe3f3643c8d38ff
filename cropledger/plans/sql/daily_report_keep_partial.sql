SELECT *
FROM (
    SELECT report_date, product_code, product_name, category_name,
           coalesce(COLUMNS('_kg$|_stock$|_out$|_tomorrow$'), 0),
           s.harvest_kg + s.premium_stock + s.premium_out + s.standard_stock + s.standard_out
               + s.forecast_tomorrow IS NULL AS is_partial
    FROM {{day_sums}} s
)
WHERE harvest_kg + premium_stock + premium_out + standard_stock + standard_out + forecast_tomorrow > 0

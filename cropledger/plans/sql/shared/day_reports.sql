SELECT report_date,
       CAST(row_number() OVER (PARTITION BY report_date ORDER BY product_code) AS int) AS seq,
       * EXCLUDE (report_date)
FROM {{day_sums}}
WHERE harvest_kg + premium_stock + premium_out + standard_stock + standard_out + forecast_tomorrow > 0

WITH latest AS (
    SELECT farm, product_code, f.report_date + 1 AS report_date, day_1
    FROM {{dated_forecast}} f
    QUALIFY row_number() OVER (PARTITION BY farm, f.report_date, product_code
                               ORDER BY stamp DESC, row_id DESC) = 1
)
SELECT farm, count(*) AS pair_count,
       CASE WHEN count(DISTINCT day_1) > 1 THEN regr_slope(harvest_kg, day_1) END AS slope,
       CASE WHEN count(DISTINCT day_1) > 1 THEN regr_intercept(harvest_kg, day_1) END AS intercept
FROM latest JOIN {{actuals}} USING (farm, product_code, report_date)
WHERE day_1 > 0 AND harvest_kg > 0
GROUP BY farm

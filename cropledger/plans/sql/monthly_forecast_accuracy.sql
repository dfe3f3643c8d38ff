WITH actuals AS (
    SELECT farm, product_code AS harvested, report_date AS day, harvest_kg,
           CAST(date_trunc('month', report_date) AS date) AS month_start
    FROM {{actuals}}
), latest AS (
    SELECT *, last_day(report_date) + 1 AS month_start
    FROM {{dated_forecast}}
    QUALIFY row_number() OVER (PARTITION BY farm, month_start, product_code
                               ORDER BY stamp DESC, row_id DESC) = 1
)
SELECT farm, product_code, month_start, CAST(count(DISTINCT day) AS int) AS days_reported,
       CAST(month_1 AS decimal(38, 3)) AS forecast_kg,
       coalesce(sum(harvest_kg) FILTER (harvested = product_code), 0) AS actual_kg,
       forecast_kg - actual_kg AS error_kg
FROM latest JOIN actuals USING (farm, month_start)
GROUP BY farm, product_code, month_start, month_1

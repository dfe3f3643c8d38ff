WITH actuals AS {{actuals}}, latest AS (
    SELECT * FROM {{dated_forecast}}
    QUALIFY row_number() OVER (PARTITION BY farm, report_date, product_code
                               ORDER BY stamp DESC, row_id DESC) = 1
), figures AS (
    SELECT farm, product_code, unnest([1, 2, 3, 4, 5]) AS lead_days,
           report_date + unnest([1, 2, 3, 4, 5]) AS report_date,
           unnest([day_1, day_2, day_3, day_4, day_5]) AS expected
    FROM latest
)
SELECT farm, lead_days, count(*) AS pair_count, sum(expected) AS forecast_kg,
       coalesce(sum(harvest_kg), 0) AS actual_kg,
       sum(abs(expected - coalesce(harvest_kg, 0))) AS abs_error_kg,
       CASE WHEN actual_kg > 0 THEN abs_error_kg / actual_kg END AS error_rate
FROM (SELECT * FROM figures SEMI JOIN actuals USING (farm, report_date))
LEFT JOIN actuals USING (farm, report_date, product_code)
WHERE expected IS NOT NULL
GROUP BY farm, lead_days

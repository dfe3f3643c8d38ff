WITH actuals AS {{actuals}}, latest AS (
    SELECT *, CAST(date_trunc('week', report_date) AS date) + 7 AS week_start
    FROM {{dated_forecast}}
    WHERE next_week_total IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY farm, week_start, product_code
                               ORDER BY stamp DESC, row_id DESC) = 1
), figures AS (
    SELECT farm, product_code, week_start, week_start + unnest([0, 1, 2, 3, 4, 5, 6]) AS report_date,
           unnest([next_week_1, next_week_2, next_week_3, next_week_4, next_week_5, next_week_6,
                   next_week_7]) AS expected
    FROM latest
)
SELECT farm, product_code, week_start, CAST(count(*) AS int) AS days_compared,
       coalesce(sum(expected), 0) AS forecast_kg, coalesce(sum(harvest_kg), 0) AS actual_kg,
       sum(abs(coalesce(expected, 0) - coalesce(harvest_kg, 0))) AS abs_error_kg
FROM (SELECT * FROM figures SEMI JOIN actuals USING (farm, report_date))
LEFT JOIN actuals USING (farm, report_date, product_code)
GROUP BY ALL

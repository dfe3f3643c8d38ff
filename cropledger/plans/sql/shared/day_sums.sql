-- The six sums of every day and categorised product; null where there are no values.
WITH picked AS (
    SELECT report_date, product_code, sum(harvest_kg) AS harvest_kg FROM {{actuals}} GROUP BY ALL
), stocked AS (
    SELECT report_date, product_code,
           sum(premium_stock) AS premium_stock, sum(premium_out) AS premium_out,
           sum(standard_stock) AS standard_stock, sum(standard_out) AS standard_out,
           sum(forecast_tomorrow) AS forecast_tomorrow
    FROM {{current_snapshots}}
    GROUP BY ALL
)
SELECT report_date, product_code, product_name, category_name, harvest_kg, premium_stock,
       premium_out, standard_stock, standard_out, forecast_tomorrow
FROM (SELECT * FROM picked FULL JOIN stocked USING (report_date, product_code))
JOIN {{catalogue}} USING (product_code)

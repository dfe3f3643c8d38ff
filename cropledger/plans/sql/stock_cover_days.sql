WITH days AS (
    SELECT farm, product_code, report_date,
           list_sum([premium_stock, standard_stock, 0]) AS stock_kg,
           list_sum([premium_out, standard_out, 0]) AS out_kg
    FROM {{current_snapshots}}
)
SELECT farm, product_code, today.report_date, today.stock_kg,
       CAST(count(*) AS int) AS days_reported, sum(past.out_kg) AS week_out_kg,
       CASE WHEN week_out_kg > 0 THEN today.stock_kg * days_reported / week_out_kg END AS cover_days
FROM days today JOIN days past USING (farm, product_code)
WHERE today.report_date - past.report_date BETWEEN 0 AND 6
GROUP BY 1, 2, 3, 4

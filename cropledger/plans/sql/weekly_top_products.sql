WITH weeks AS (
    SELECT farm, product_code, CAST(date_trunc('week', report_date) AS date) AS week_start,
           sum(harvest_kg) AS harvest_kg
    FROM {{actuals}}
    GROUP BY ALL
), earlier AS (
    SELECT farm, product_code, week_start + 7 AS week_start, harvest_kg AS previous_week_kg
    FROM weeks
)
SELECT farm, week_start,
       CAST(row_number() OVER (PARTITION BY farm, week_start ORDER BY harvest_kg DESC, product_code)
            AS int) AS place,
       product_code, product_name, harvest_kg, previous_week_kg
FROM weeks
LEFT JOIN earlier USING (farm, product_code, week_start)
LEFT JOIN products USING (product_code)
WHERE harvest_kg > 0
QUALIFY place <= 3

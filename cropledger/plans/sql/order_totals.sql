WITH lines AS (
    SELECT farm, 'production' AS order_kind, production_order AS typed, product_code, report_date,
           harvest_kg AS weight
    FROM {{current_harvest}}
    UNION ALL
    SELECT farm, 'sales', sales_order, product_code, report_date,
           if(sheet = 9, list_sum([vip_kg, catering_kg, gift_kg]), standard_sold)
    FROM {{current_movements}}
    WHERE sheet IN (9, 13)
)
SELECT farm, order_kind, upper(trim(typed, {{spaces}})) AS order_number, count(*) AS line_count,
       count(DISTINCT product_code) AS product_count, coalesce(sum(weight), 0) AS kg,
       min(report_date) AS first_date, max(report_date) AS last_date
FROM lines
WHERE order_number != ''
GROUP BY ALL

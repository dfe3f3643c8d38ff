WITH versions AS (
    SELECT farm, rtrim(product_code, ' ') AS product_code, stamp, {{report_date}} AS report_date,
           sum(harvest_kg) AS harvest_kg
    FROM harvest
    GROUP BY ALL
)
SELECT farm, product_code, stamp, report_date, lag(stamp) OVER same_day AS previous_stamp,
       lag(harvest_kg) OVER same_day AS previous_kg, harvest_kg,
       harvest_kg - previous_kg AS change_kg, lead(stamp) OVER same_day IS NULL AS is_final
FROM versions
WHERE report_date IS NOT NULL
WINDOW same_day AS (PARTITION BY farm, product_code, report_date ORDER BY stamp)
QUALIFY previous_stamp IS NOT NULL

WITH RECURSIVE steps AS MATERIALIZED (
    SELECT DISTINCT product_code, origin, destination, report_date
    FROM {{receipts}}
    WHERE kg > 0 AND report_date >= DATE '2016-04-01'
), chains (product_code, farm, day, length) AS (
    SELECT product_code, destination, report_date, 1 FROM steps WHERE origin = '北京'
    UNION
    SELECT s.product_code, s.destination, s.report_date, c.length + 1
    FROM chains c
    JOIN steps s ON s.product_code = c.product_code AND s.origin = c.farm AND s.report_date >= c.day
    WHERE c.length < (SELECT count(DISTINCT destination) FROM steps)
)
SELECT product_code, farm, min(day) AS first_reached, min(length) AS min_steps
FROM chains
WHERE farm != '北京'
GROUP BY ALL

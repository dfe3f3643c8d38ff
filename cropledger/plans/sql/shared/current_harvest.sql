-- The dated harvest lines with the greatest stamp of their farm, day and product.
SELECT *
FROM (SELECT * REPLACE (rtrim(product_code, ' ') AS product_code), {{report_date}} AS report_date
      FROM harvest)
WHERE report_date IS NOT NULL
QUALIFY stamp = max(stamp) OVER (PARTITION BY farm, report_date, product_code)

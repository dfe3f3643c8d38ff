-- The dated movements with the greatest stamp of their farm, day, product and sheet.
SELECT *
FROM (SELECT *, {{report_date}} AS report_date FROM movements)
WHERE report_date IS NOT NULL
QUALIFY stamp = max(stamp) OVER (PARTITION BY farm, report_date, product_code, sheet)

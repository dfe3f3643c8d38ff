SELECT * EXCLUDE (precedence)
FROM {{ranked_snapshots}}
WHERE report_date IS NOT NULL
QUALIFY precedence = min(precedence) OVER (PARTITION BY farm, report_date, product_code)

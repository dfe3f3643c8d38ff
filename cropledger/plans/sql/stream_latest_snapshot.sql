SELECT farm, report_date, * EXCLUDE (farm, report_date)
FROM {{current_snapshots}}
WHERE farm IS NOT NULL AND product_code IS NOT NULL

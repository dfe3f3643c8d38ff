SELECT farm, report_date, (seq + 9) // 10 AS page, * EXCLUDE (farm, report_date)
FROM {{farm_reports}}

SELECT farm, report_date, product_code, sum(harvest_kg) AS harvest_kg
FROM {{current_harvest}}
GROUP BY ALL

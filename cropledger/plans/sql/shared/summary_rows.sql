SELECT *
FROM {{current_movements}}
QUALIFY row_id = max(row_id) OVER (PARTITION BY farm, report_date, product_code, sheet)

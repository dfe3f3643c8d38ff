WITH days AS (
    SELECT farm, product_code, report_date, CAST(premium_stock AS decimal(38, 3)) AS stock_kg,
           greatest(list_sum([premium_stock_local_in, premium_stock_transfer_in, 0]), 0) AS inflow
    FROM {{summary_rows}}
    WHERE sheet = 4
), backwards AS (
    SELECT farm, product_code, today.report_date, today.stock_kg, past.report_date AS since,
           today.report_date - past.report_date AS age,
           sum(past.inflow) OVER (PARTITION BY farm, product_code, today.report_date
                                  ORDER BY past.report_date DESC) AS received
    FROM days today JOIN days past USING (farm, product_code)
    WHERE today.stock_kg > 0 AND past.report_date <= today.report_date
)
SELECT farm, product_code, report_date, stock_kg,
       least(stock_kg, max(received) FILTER (age = 0)) AS fresh_kg,
       least(stock_kg, max(received) FILTER (age <= 2)) - fresh_kg AS recent_kg,
       stock_kg - fresh_kg - recent_kg AS old_kg,
       max(since) FILTER (received >= stock_kg) AS oldest_date
FROM backwards
GROUP BY 1, 2, 3, 4

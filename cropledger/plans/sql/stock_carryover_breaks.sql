WITH days AS (
    SELECT farm, product_code, if(sheet = 4, 'premium', 'standard') AS grade, report_date,
           coalesce(if(sheet = 4, premium_opening, standard_opening), 0)::decimal(38, 3) AS opening,
           coalesce(if(sheet = 4, premium_stock, standard_stock), 0)::decimal(38, 3) AS closing
    FROM {{summary_rows}}
    WHERE sheet IN (4, 6)
)
SELECT farm, product_code, grade, today.report_date, today.opening AS opening_kg,
       yesterday.closing AS previous_closing_kg, opening_kg - previous_closing_kg AS gap_kg
FROM days today JOIN days yesterday USING (farm, product_code, grade)
WHERE yesterday.report_date = today.report_date - 1 AND gap_kg != 0

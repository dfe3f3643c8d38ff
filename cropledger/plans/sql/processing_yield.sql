WITH days AS (
    SELECT * FROM {{actuals}}
    UNION ALL BY NAME
    SELECT farm, report_date, product_code, premium_processed AS premium_kg
    FROM {{summary_rows}} WHERE sheet = 2
    UNION ALL BY NAME
    SELECT farm, report_date, product_code, standard_processed AS standard_kg,
           standard_waste AS waste_kg
    FROM {{summary_rows}} WHERE sheet = 3
)
SELECT *, CASE WHEN harvest_kg > 0 THEN (premium_kg + standard_kg) / harvest_kg END AS yield_rate
FROM (
    SELECT farm, product_code, CAST(date_trunc('week', report_date) AS date) AS week_start,
           coalesce(sum(COLUMNS('_kg$')), 0)
    FROM days
    GROUP BY ALL
)

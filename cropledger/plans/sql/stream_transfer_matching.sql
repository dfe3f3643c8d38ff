WITH legs AS (
    SELECT * REPLACE (nullif(upper(trim(transfer_order, {{spaces}})), '') AS transfer_order),
           if(sheet IN (5, 10), 'premium', 'standard') AS grade, {{report_date}} AS report_date
    FROM movements
)
SELECT d.row_id AS dispatch_id, r.row_id AS receipt_id, grade, transfer_order, product_code,
       d.farm AS origin, r.farm AS destination,
       CAST(r.report_date - d.report_date AS int) AS transit_days,
       if(grade = 'premium', d.premium_transfer_out, d.standard_transfer_out) AS sent_kg,
       if(grade = 'premium', r.premium_transfer_in, r.standard_transfer_in) AS received_kg
FROM legs d JOIN legs r USING (grade, transfer_order, product_code)
WHERE d.sheet IN (10, 12) AND r.sheet IN (5, 7) AND transit_days BETWEEN 0 AND 3

SELECT if(sheet IN (5, 10), 'premium', 'standard') AS grade,
       upper(trim(m.transfer_order, {{spaces}})) AS transfer_order, product_code,
       coalesce(sum(CASE sheet WHEN 10 THEN premium_transfer_out
                               WHEN 12 THEN standard_transfer_out END), 0) AS sent_kg,
       coalesce(sum(CASE sheet WHEN 5 THEN premium_transfer_in
                               WHEN 7 THEN standard_transfer_in END), 0) AS received_kg,
       coalesce(sum(transfer_loss) FILTER (sheet IN (5, 7)), 0) AS loss_kg,
       sent_kg - received_kg - loss_kg AS gap_kg,
       CASE WHEN min(sheet) >= 10 THEN 'not_received'
            WHEN max(sheet) < 10 THEN 'not_sent'
            WHEN gap_kg = 0 THEN 'balanced'
            ELSE 'differs' END AS status
FROM {{current_movements}} m
WHERE sheet IN (5, 7, 10, 12) AND trim(m.transfer_order, {{spaces}}) != ''
GROUP BY 1, 2, 3

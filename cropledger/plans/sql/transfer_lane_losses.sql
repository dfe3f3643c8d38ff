SELECT coalesce(origin, '') AS origin, destination, grade, count(*) AS line_count,
       sum(kg) AS received_kg, coalesce(sum(transfer_loss), 0) AS loss_kg,
       CASE WHEN sum(kg::decimal(38, 3) + transfer_loss) > 0
            THEN loss_kg / sum(kg::decimal(38, 3) + transfer_loss) END AS loss_rate
FROM {{receipts}}
GROUP BY 1, 2, 3

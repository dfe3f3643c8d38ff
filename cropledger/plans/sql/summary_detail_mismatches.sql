WITH pairs AS (
    SELECT upload_id, product_code,
           unnest(['premium_stock_transfer_in', 'standard_stock_transfer_in', 'premium_out_group',
                   'premium_out_transfer', 'standard_out_transfer', 'standard_out_daily'])
               AS summary_name,
           unnest([premium_stock_transfer_in, standard_stock_transfer_in, premium_out_group,
                   premium_out_transfer, standard_out_transfer, standard_out_daily]) AS summary,
           unnest([premium_transfer_in, standard_transfer_in,
                   list_sum([vip_kg, catering_kg, gift_kg]),
                   premium_transfer_out, standard_transfer_out, standard_sold]) AS detail
    FROM movements
)
SELECT upload_id, product_code, summary_name, coalesce(sum(summary), 0) AS summary_kg,
       coalesce(sum(detail), 0) AS detail_kg, summary_kg - detail_kg AS gap_kg
FROM pairs
GROUP BY upload_id, product_code, summary_name
HAVING gap_kg != 0

SELECT upload_id, if(tag = 4, 'premium', 'standard') AS grade, row_no, stamp, farm, product_code,
       q[grade || '_opening'] AS opening_kg, q[grade || '_stock_local_in'] AS local_in_kg,
       q[grade || '_stock_transfer_in'] AS transfer_in_kg, q[grade || '_stock_out'] AS out_kg,
       q['expired_loss'] AS expired_kg, q[grade || '_stock'] AS closing_kg
FROM {{facts}}
WHERE layout = 'v3' AND tag IN (4, 6)

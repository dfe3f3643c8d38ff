SELECT upload_id, if(tag IN (5, 10), 'premium', 'standard') AS grade,
       if(tag IN (5, 7), 'in', 'out') AS direction, row_no, stamp, farm, product_code,
       q[grade || '_transfer_' || direction] AS kg, q['transfer_loss'] AS loss_kg,
       t[grade || if(direction = 'in', '_origin', '_destination')] AS other_farm,
       t['transfer_order'] AS transfer_order
FROM {{facts}}
WHERE layout = 'v3' AND tag IN (5, 7, 10, 12)

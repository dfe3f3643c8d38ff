SELECT upload_id, if(tag = 8, 'premium', 'standard') AS grade, row_no, stamp, farm, product_code,
       coalesce(q['premium_out_picked'], q['standard_out_daily']) AS direct_kg,
       q['premium_out_group'] AS group_kg, q[grade || '_out_transfer'] AS transfer_kg,
       q[grade || '_out'] AS total_kg
FROM {{facts}}
WHERE layout = 'v3' AND tag IN (8, 11)

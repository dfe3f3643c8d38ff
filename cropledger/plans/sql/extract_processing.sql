SELECT upload_id, if(tag = 2, 'premium', 'standard') AS grade, row_no, stamp, farm, product_code,
       q['premium_processed_1'] AS class_1_kg, q['premium_processed_2'] AS class_2_kg,
       q['premium_processed_3'] AS class_3_kg, q[grade || '_processed'] AS processed_kg,
       q['standard_waste'] AS waste_kg
FROM {{facts}}
WHERE layout = 'v3' AND tag IN (2, 3)

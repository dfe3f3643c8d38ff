SELECT row_id, upload_id, row_no, stamp, farm, product_code, '预计出菜表' AS sheet, product_name,
       category_name, q['day_1'] AS day_1, q['day_2'] AS day_2, q['day_3'] AS day_3,
       q['day_4'] AS day_4, q['day_5'] AS day_5, q['month_1'] AS month_1
FROM {{facts}} JOIN {{catalogue}} USING (product_code)
WHERE layout = 'v3' AND tag = 14

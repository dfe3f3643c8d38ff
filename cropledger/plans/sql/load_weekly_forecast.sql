SELECT upload_id, row_no, layout, stamp, farm, product_code, q['day_1'] AS day_1,
       q['next_week_1'] AS next_week_1, q['next_week_2'] AS next_week_2,
       q['next_week_3'] AS next_week_3, q['next_week_4'] AS next_week_4,
       q['next_week_5'] AS next_week_5, q['next_week_6'] AS next_week_6,
       q['next_week_7'] AS next_week_7, q['next_week_total'] AS next_week_total,
       q['month_1'] AS month_1, q['month_2'] AS month_2, q['month_3'] AS month_3
FROM {{facts}}
WHERE layout IN ('v1', 'v2') AND tag = 14

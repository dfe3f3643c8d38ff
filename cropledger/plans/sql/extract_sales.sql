SELECT upload_id, channel, row_no, stamp, farm, product_code,
       coalesce(q[channel || '_kg'], q['standard_sold']) AS kg,
       t[channel || '_customer'] AS customer, t['sales_order'] AS sales_order
FROM (
    SELECT *, unnest(if(tag = 9, ['vip', 'catering', 'gift'], ['daily'])) AS channel
    FROM {{facts}}
    WHERE layout = 'v3' AND tag IN (9, 13)
)

SELECT upload_id, tag AS sheet, row_no, stamp, farm, product_code,
       list_max(map_values(q)) AS kg,
       coalesce(t['premium_origin'], t['standard_origin'],
                t['premium_destination'], t['standard_destination']) AS other_farm,
       coalesce(t['transfer_order'], t['sales_order']) AS order_number
FROM {{facts}}
WHERE layout = 'v2' AND tag IN (5, 7, 10, 12, 13) AND order_number != ''

SELECT row_id, upload_id, row_no, stamp, farm, product_code, tag AS sheet,
       q['premium_processed_1'] AS premium_processed_1,
       q['premium_processed_2'] AS premium_processed_2,
       q['premium_processed_3'] AS premium_processed_3,
       q['premium_processed'] AS premium_processed,
       q['standard_processed'] AS standard_processed,
       q['standard_waste'] AS standard_waste,
       q['premium_opening'] AS premium_opening,
       q['premium_stock_local_in'] AS premium_stock_local_in,
       q['premium_stock_transfer_in'] AS premium_stock_transfer_in,
       q['premium_stock_out'] AS premium_stock_out,
       q['expired_loss'] AS expired_loss,
       q['premium_stock'] AS premium_stock,
       q['premium_transfer_in'] AS premium_transfer_in,
       q['transfer_loss'] AS transfer_loss,
       t['premium_origin'] AS premium_origin,
       t['transfer_order'] AS transfer_order,
       q['standard_opening'] AS standard_opening,
       q['standard_stock_local_in'] AS standard_stock_local_in,
       q['standard_stock_transfer_in'] AS standard_stock_transfer_in,
       q['standard_stock_out'] AS standard_stock_out,
       q['standard_stock'] AS standard_stock,
       q['standard_transfer_in'] AS standard_transfer_in,
       t['standard_origin'] AS standard_origin,
       q['premium_out_picked'] AS premium_out_picked,
       q['premium_out_group'] AS premium_out_group,
       q['premium_out_transfer'] AS premium_out_transfer,
       q['premium_out'] AS premium_out,
       q['vip_kg'] AS vip_kg,
       t['vip_customer'] AS vip_customer,
       q['catering_kg'] AS catering_kg,
       t['catering_customer'] AS catering_customer,
       q['gift_kg'] AS gift_kg,
       t['gift_customer'] AS gift_customer,
       t['sales_order'] AS sales_order,
       q['premium_transfer_out'] AS premium_transfer_out,
       t['premium_destination'] AS premium_destination,
       q['standard_out_daily'] AS standard_out_daily,
       q['standard_out_transfer'] AS standard_out_transfer,
       q['standard_out'] AS standard_out,
       q['standard_transfer_out'] AS standard_transfer_out,
       t['standard_destination'] AS standard_destination,
       q['standard_sold'] AS standard_sold
FROM {{facts}}
WHERE layout = 'v3' AND tag BETWEEN 2 AND 13

-- The sheets of the three layouts. Columns start at first_cell; * marks a text, - an unused cell.
WITH names (tag, sheet_name) AS (
    VALUES (1, '表2.1毛菜采摘表'), (2, '表2.2精品菜加工表'), (3, '表2.3商品菜加工表'),
           (4, '表2.4精品菜总库存表'), (5, '表2.4.1精品菜调拨入库表'), (6, '表2.5商品菜总库存表'),
           (7, '表2.5.1商品菜调拨入库表'), (8, '表2.6精品菜出库表'), (9, '表2.6.1精品菜团购出库表'),
           (10, '表2.6.2精品菜调拨出库表'), (11, '表2.7商品菜出库表'), (12, '表2.7.1商品菜调拨出库表'),
           (13, '表2.7.2当日商品菜出库表'), (14, '表2.8预计出菜表')
), shapes (tag, layouts, code_cell, width, first_cell, listed) AS (
    VALUES
    (1, 'v3', 1, 10, 4, 'plot* - picker* harvest_kg residue_kg production_order* area'),
    (1, 'v2', 1, 10, 4, 'plot* harvest_date* picker* harvest_kg residue_kg production_order*'),
    (1, 'v1', 1, 10, 5, 'plot* harvest_date* picker* harvest_kg residue_kg'),
    (2, 'v1 v2 v3', 0, 7, 3,
     'premium_processed_1 premium_processed_2 premium_processed_3 premium_processed'),
    (3, 'v1 v2 v3', 0, 5, 3, 'standard_processed standard_waste'),
    (4, 'v3', 0, 9, 3, 'premium_opening premium_stock_local_in premium_stock_transfer_in '
                       || 'premium_stock_out expired_loss premium_stock'),
    (4, 'v1 v2', 0, 8, 3, 'premium_opening premium_stock_local_in premium_stock_transfer_in '
                          || 'premium_stock_out premium_stock'),
    (5, 'v3', 1, 8, 4, 'premium_transfer_in transfer_loss premium_origin* transfer_order*'),
    (5, 'v2', 1, 7, 4, 'premium_transfer_in premium_origin* transfer_order*'),
    (5, 'v1', 1, 6, 4, 'premium_transfer_in premium_origin*'),
    (6, 'v1 v2 v3', 0, 8, 3, 'standard_opening standard_stock_local_in standard_stock_transfer_in '
                             || 'standard_stock_out standard_stock'),
    (7, 'v3', 1, 8, 4, 'standard_transfer_in transfer_loss standard_origin* transfer_order*'),
    (7, 'v2', 1, 7, 4, 'standard_transfer_in standard_origin* transfer_order*'),
    (7, 'v1', 1, 6, 4, 'standard_transfer_in standard_origin*'),
    (8, 'v1 v2 v3', 0, 7, 3,
     'premium_out_picked premium_out_group premium_out_transfer premium_out'),
    (9, 'v2 v3', 1, 11, 4,
     'vip_kg vip_customer* catering_kg catering_customer* gift_kg gift_customer* sales_order*'),
    (9, 'v1', 1, 10, 4,
     'vip_kg vip_customer* catering_kg catering_customer* gift_kg gift_customer*'),
    (10, 'v2 v3', 1, 7, 4, 'premium_transfer_out premium_destination* transfer_order*'),
    (10, 'v1', 1, 6, 4, 'premium_transfer_out premium_destination*'),
    (11, 'v1 v2 v3', 0, 6, 3, 'standard_out_daily standard_out_transfer standard_out'),
    (12, 'v2 v3', 1, 7, 4, 'standard_transfer_out standard_destination* transfer_order*'),
    (12, 'v1', 1, 6, 4, 'standard_transfer_out standard_destination*'),
    (13, 'v2 v3', 1, 6, 4, 'standard_sold sales_order*'),
    (14, 'v3', 0, 1, 3, 'day_1 day_2 day_3 day_4 day_5 month_1'),
    (14, 'v1 v2', 0, 15, 3, 'day_1 next_week_1 next_week_2 next_week_3 next_week_4 next_week_5 '
                            || 'next_week_6 next_week_7 next_week_total month_1 month_2 month_3')
)
SELECT unnest(string_split(layouts, ' ')) AS layout, sheet_name, tag, code_cell, width, first_cell,
       string_split(listed, ' ') AS listed
FROM shapes JOIN names USING (tag)

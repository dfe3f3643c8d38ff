SELECT coalesce(sum(COLUMNS('_kg$|_stock$|_out$|_tomorrow$')), 0),
       count(*) AS product_count, (count(*) + 9) // 10 AS page_count
FROM {{one_day_report}}

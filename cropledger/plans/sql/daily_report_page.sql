SELECT seq, product_code, product_name, category_name,
       CAST(COLUMNS('_kg$|_stock$|_out$|_tomorrow$') AS varchar)
FROM {{one_day_report}}
WHERE seq <= 10

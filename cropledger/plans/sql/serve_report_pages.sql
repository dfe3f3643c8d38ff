WITH wanted AS {{calls}}
SELECT request_id, page, seq, product_code, product_name, category_name,
       CAST(COLUMNS('_kg$|_stock$|_out$|_tomorrow$') AS varchar)
FROM wanted JOIN {{wanted_reports}} USING (digits, only_farm, only_category)
WHERE (seq + 9) // 10 = page

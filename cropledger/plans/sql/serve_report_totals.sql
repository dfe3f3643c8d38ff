WITH wanted AS {{calls}}
SELECT request_id, count(seq) AS product_count, (count(seq) + 9) // 10 AS page_count,
       CAST(coalesce(sum(COLUMNS('_kg$|_stock$|_out$|_tomorrow$')), 0) AS varchar)
FROM wanted LEFT JOIN {{wanted_reports}} USING (digits, only_farm, only_category)
GROUP BY request_id

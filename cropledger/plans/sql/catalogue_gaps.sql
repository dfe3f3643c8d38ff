WITH uses AS (
    SELECT rtrim(product_code, ' ') AS product_code, farm, harvest_kg, true AS is_line FROM harvest
    UNION ALL
    SELECT product_code, farm, 0, false FROM farm_snapshots WHERE product_code IS NOT NULL
)
SELECT u.product_code,
       CASE WHEN p.product_code IS NULL THEN 'unknown_product'
            WHEN p.category_id IS NULL THEN 'no_category'
            ELSE 'unknown_category' END AS problem,
       count(*) FILTER (is_line) AS harvest_rows, count(*) FILTER (NOT is_line) AS snapshot_rows,
       sum(harvest_kg) AS harvest_kg, count(DISTINCT farm) AS farm_count
FROM uses u
LEFT JOIN products p ON p.product_code = u.product_code
LEFT JOIN categories c ON c.category_id = p.category_id
WHERE c.category_id IS NULL
GROUP BY ALL

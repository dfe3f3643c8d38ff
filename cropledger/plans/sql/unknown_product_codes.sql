WITH source_rows AS (SELECT * FROM sheet_rows WHERE layout = 'v3'), known AS (
    SELECT 'products' AS catalogue, product_code FROM products
    UNION SELECT 'outbound_products', product_code FROM outbound_products
), used AS (
    SELECT *, if(tag IN (11, 12, 13), 'outbound_products', 'products') AS catalogue
    FROM {{coded_rows}}
    WHERE regexp_matches(product_code, '[0-9]') AND NOT contains(product_code, '品')
)
SELECT catalogue, product_code, count(*) AS row_count, count(DISTINCT upload_id) AS upload_count,
       count(DISTINCT farm) AS farm_count, min(stamp) AS first_stamp, max(stamp) AS last_stamp,
       product_code IN (SELECT product_code FROM known) IS TRUE AS in_other_catalogue
FROM used ANTI JOIN known USING (catalogue, product_code)
GROUP BY catalogue, product_code

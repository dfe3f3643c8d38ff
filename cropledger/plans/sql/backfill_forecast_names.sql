SELECT row_id, product_code, c.product_name, c.category_name,
       CASE WHEN f.product_name IS NOT DISTINCT FROM c.product_name
             AND f.category_name IS NOT DISTINCT FROM c.category_name THEN 'unchanged'
            WHEN coalesce(f.product_name, f.category_name) IS NULL THEN 'filled'
            ELSE 'renamed' END AS outcome
FROM forecast f JOIN {{catalogue}} c USING (product_code)
UNION ALL
SELECT row_id, product_code, product_name, category_name, 'not_in_catalogue'
FROM forecast ANTI JOIN {{catalogue}} USING (product_code)

-- The numbered report for each distinct digits, only_farm and only_category in wanted.
WITH choices AS (
    SELECT DISTINCT digits, only_farm, only_category FROM wanted
), picked AS (
    SELECT digits, only_farm, only_category, code AS product_code, sum(harvest_kg) AS harvest_kg
    FROM (
        SELECT *, rtrim(product_code, ' ') AS code
        FROM choices JOIN harvest ON stamp BETWEEN digits || '00' AND digits || '24'
        WHERE only_farm IN ('', farm)
        QUALIFY stamp = max(stamp) OVER (PARTITION BY digits, only_farm, only_category, farm, code)
    )
    GROUP BY ALL
), stocked AS (
    SELECT digits, only_farm, only_category, product_code,
           sum(premium_stock) AS premium_stock, sum(premium_out) AS premium_out,
           sum(standard_stock) AS standard_stock, sum(standard_out) AS standard_out,
           sum(forecast_tomorrow) AS forecast_tomorrow
    FROM (
        SELECT *
        FROM choices JOIN {{ranked_snapshots}} ON stamp BETWEEN digits || '00' AND digits || '24'
        WHERE only_farm IN ('', farm)
        QUALIFY precedence = min(precedence)
            OVER (PARTITION BY digits, only_farm, only_category, farm, product_code)
    )
    GROUP BY ALL
)
SELECT digits, only_farm, only_category,
       CAST(row_number() OVER (PARTITION BY digits, only_farm, only_category ORDER BY product_code)
            AS int) AS seq,
       product_code, product_name, category_name, harvest_kg, premium_stock, premium_out,
       standard_stock, standard_out, forecast_tomorrow
FROM picked
JOIN stocked USING (digits, only_farm, only_category, product_code)
JOIN {{catalogue}} USING (product_code)
WHERE harvest_kg + premium_stock + premium_out + standard_stock + standard_out + forecast_tomorrow > 0
  AND only_category IN ('', category_name)

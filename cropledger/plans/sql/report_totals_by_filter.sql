WITH days AS {{day_reports}}, farms AS {{farm_reports}}, lines AS (
    SELECT 'all' AS scope, '' AS farm, * REPLACE ('' AS category_name) FROM days
    UNION ALL BY NAME
    SELECT 'category' AS scope, '' AS farm, * FROM days WHERE category_name IS NOT NULL
    UNION ALL BY NAME
    SELECT 'farm' AS scope, * REPLACE ('' AS category_name) FROM farms
    UNION ALL BY NAME
    SELECT 'farm_category' AS scope, * FROM farms WHERE category_name IS NOT NULL
)
SELECT report_date, scope, farm, category_name, count(*) AS product_count,
       sum(COLUMNS('_kg$|_stock$|_out$|_tomorrow$'))
FROM lines
GROUP BY ALL

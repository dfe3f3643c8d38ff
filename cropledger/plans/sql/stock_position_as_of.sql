WITH figures AS (
    SELECT * FROM {{ranked_snapshots}}
    WHERE farm IS NOT NULL AND product_code IS NOT NULL AND report_date IS NOT NULL
), taken AS (
    SELECT *
    FROM (SELECT *, report_date + unnest([0, 1, 2, 3, 4, 5, 6]) AS as_of FROM figures)
    WHERE as_of <= (SELECT max(report_date) FROM figures)
    QUALIFY precedence = min(precedence) OVER (PARTITION BY as_of, farm, product_code)
)
SELECT as_of, product_code, count(*) AS farm_count,
       count(*) FILTER (report_date < as_of) AS carried_farms,
       coalesce(sum(premium_stock), 0) AS premium_stock,
       coalesce(sum(standard_stock), 0) AS standard_stock
FROM taken
GROUP BY ALL

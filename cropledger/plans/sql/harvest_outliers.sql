WITH lines AS (
    SELECT row_id, farm, rtrim(product_code, ' ') AS product_code,
           CAST(harvest_kg AS decimal(38, 3)) AS harvest_kg
    FROM harvest
), medians AS (
    SELECT farm, product_code, list_sort(list(harvest_kg))[(count(*) + 1) // 2] AS median_kg
    FROM lines
    GROUP BY ALL
    HAVING count(*) >= 10
), spreads AS (
    SELECT farm, product_code, median_kg,
           list_sort(list(abs(harvest_kg - median_kg)))[(count(*) + 1) // 2] AS spread_kg
    FROM lines JOIN medians USING (farm, product_code)
    GROUP BY ALL
)
SELECT *
FROM lines JOIN spreads USING (farm, product_code)
WHERE spread_kg > 0 AND abs(harvest_kg - median_kg) > 10 * spread_kg

WITH chosen_files AS {{new_files}}, lines AS (
    SELECT farm, rtrim(product_code, ' ') AS product_code, stamp, harvest_kg, false AS is_new
    FROM harvest
    UNION ALL
    SELECT farm, rtrim(product_code, ' '), stamp, q['harvest_kg'], true
    FROM {{imported_rows}}
    WHERE tag = 1 AND reason IS NULL
), compared AS (
    SELECT *, max(stamp) OVER same_key AS last_stamp, bool_and(is_new) OVER same_key AS is_new_key
    FROM (SELECT *, {{report_date}} AS report_date FROM lines)
    WHERE report_date IS NOT NULL
    WINDOW same_key AS (PARTITION BY farm, report_date, product_code)
)
SELECT farm, report_date, product_code, stamp, count(*) AS line_count,
       sum(harvest_kg) AS harvest_kg,
       CASE WHEN bool_and(is_new_key) THEN 'inserted'
            WHEN bool_and(is_new) THEN 'replaced'
            WHEN bool_or(is_new) THEN 'added'
            ELSE 'kept' END AS outcome
FROM compared
WHERE stamp = last_stamp
GROUP BY ALL

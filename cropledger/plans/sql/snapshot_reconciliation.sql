WITH loaded AS (
    SELECT farm, product_code, stamp,
           sum(coalesce(premium_stock, 0)) + sum(coalesce(standard_stock, 0)) AS loaded
    FROM movements
    WHERE sheet IN (4, 6)
    GROUP BY ALL
), reported AS (
    SELECT farm, product_code, stamp,
           arg_min(list_sum([premium_stock, standard_stock, 0]), precedence) AS reported
    FROM {{ranked_snapshots}}
    WHERE farm IS NOT NULL AND product_code IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, {{report_date}} AS report_date, l.loaded - r.reported AS gap
    FROM loaded l FULL JOIN reported r USING (farm, product_code, stamp)
)
SELECT farm, report_date, count(gap) AS matched_keys,
       count(loaded) - count(gap) AS loaded_only_keys,
       count(reported) - count(gap) AS snapshot_only_keys,
       coalesce(sum(reported + gap), 0) AS loaded_kg, coalesce(sum(loaded - gap), 0) AS snapshot_kg,
       coalesce(sum(abs(gap)), 0) AS abs_gap_kg
FROM compared
WHERE report_date IS NOT NULL
GROUP BY ALL

-- The rows of source_rows on known sheets, with their sheet's shape and their product code.
SELECT *,
       CASE WHEN tag = 14
            THEN NOT regexp_full_match(trim(product_code, {{spaces}}), '[+-]?[0-9]+')
            ELSE product_code = '' OR (contains(product_code, '品') AND (layout != 'v1' OR tag = 1))
       END AS is_header
FROM (
    SELECT *, left(coalesce(cells[code_cell + 1], ''), 4) AS product_code
    FROM source_rows JOIN {{sheets}} USING (layout, sheet_name)
)

WITH sheets AS (
    SELECT path, sheet ->> 'name' AS sheet_name, json_extract(sheet, '$.rows[*]') AS lines
    FROM (SELECT path, unnest(sheets) AS sheet FROM {{readable_files}})
), lines AS (
    SELECT path, sheet_name, generate_subscripts(lines, 1) - 1 AS row_no, unnest(lines) AS line
    FROM sheets
)
SELECT path, sheet_name, CAST(row_no AS int) AS row_no,
       [CASE WHEN json_type(cell) = 'VARCHAR' THEN cell ->> '$'
             WHEN json_type(cell) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN regexp_replace(printf('%.12g', CAST(cell AS double)), '^(-?[0-9]+)$', '\1.0')
             ELSE '' END
        FOR cell IN json_extract(line, '$[*]')] AS cells
FROM lines

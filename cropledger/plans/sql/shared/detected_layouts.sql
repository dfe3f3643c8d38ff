-- The workbooks of archive_rows whose layout can be told.
WITH kinds AS (
    SELECT upload_id, sheet_name, cells,
           [CASE WHEN regexp_matches(cell, '^[ \t-\r]*[-+]?\.?[0-9０-９]') THEN 'figure'
                 WHEN regexp_matches(cell, '[^ \t-\r]') THEN 'text' END FOR cell IN cells] AS kinds
    FROM archive_rows
), readings AS (
    SELECT upload_id, sheet_name, layout, len(cells) >= width AS wide_enough,
           coalesce(regexp_matches(cells[code_cell + 1], '^[ \t-\r]*[0-9]{4}'), false) AS is_line,
           list_count(kinds[first_cell + len(listed) + 1:]) > 0 AS overhangs,
           len([n FOR name, n IN listed IF kinds[first_cell + n] = CASE
                    WHEN regexp_matches(name, '(picker|origin|destination|customer)\*') THEN 'figure'
                    WHEN regexp_matches(name, '\w$') THEN 'text' END]) > 0 AS clashes
    FROM kinds JOIN {{sheets}} USING (sheet_name)
), evidence AS (
    SELECT upload_id, sheet_name, layout,
           2 * if(bool_and(is_line) OR bool_or(overhangs AND NOT is_line),
                  count_if(is_line AND (overhangs OR clashes)),
                  count_if(is_line AND clashes)) > count_if(is_line) AS misreads,
           NOT misreads AND bool_and(is_line OR NOT overhangs) AND bool_or(wide_enough) AS fits,
           bool_or(fits) OVER (PARTITION BY upload_id, sheet_name) AS fits_some
    FROM readings
    GROUP BY upload_id, sheet_name, layout
), best AS (
    SELECT upload_id, layout, bool_or(misreads AND fits_some) AS is_mixed
    FROM evidence
    GROUP BY upload_id, layout
    HAVING bool_or(fits)
    QUALIFY rank() OVER (PARTITION BY upload_id ORDER BY count_if(fits) DESC) = 1
)
SELECT upload_id, min(layout) AS detected_layout
FROM best GROUP BY ALL HAVING count(*) = 1 AND NOT bool_or(is_mixed)

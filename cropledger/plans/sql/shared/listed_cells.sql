-- One row per row of source_rows and column that its sheet lists.
WITH places AS (
    SELECT * EXCLUDE (listed), unnest(listed) AS entry,
           first_cell + generate_subscripts(listed, 1) - 1 AS cell_no
    FROM {{coded_rows}}
)
SELECT *, rtrim(entry, '*') AS column_name, ends_with(entry, '*') AS is_text,
       coalesce(cells[cell_no + 1], '') AS cell,
       left(cell, instr(trim(cell, {{spaces}}), '.') + 3) AS legacy_cell
FROM places
WHERE entry != '-'

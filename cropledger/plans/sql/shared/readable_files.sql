-- The files whose content has the shape of a workbook dump, with their sheets as JSON.
WITH texts AS MATERIALIZED (
    SELECT path, try(decode(content)) AS dump FROM landing_files
), documents AS MATERIALIZED (
    SELECT path, CASE WHEN json_valid(dump) THEN dump END AS dump FROM texts
), books AS (
    SELECT path, json_extract(dump, '$.sheets[*]') AS sheets, dump
    FROM documents
    WHERE json_type(dump, '$.sheets') = 'ARRAY'
)
SELECT path, sheets
FROM books
WHERE len(sheets) = list_unique([s ->> 'name' FOR s IN sheets
                                 IF json_type(s, '$.name') = 'VARCHAR'
                                    AND json_type(s, '$.rows') = 'ARRAY'])
  AND list_has_all(['ARRAY'], json_type(dump, '$.sheets[*].rows[*]'))
  AND NOT list_has_any(['ARRAY', 'OBJECT', 'BOOLEAN'], json_type(dump, '$.sheets[*].rows[*][*]'))

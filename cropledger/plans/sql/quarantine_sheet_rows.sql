WITH source_rows AS (SELECT *, false AS legacy FROM sheet_rows WHERE layout = 'v3')
SELECT DISTINCT upload_id, sheet_name, row_no, filename,
       [coalesce(c, '') FOR c IN cells] AS cells, reason
FROM {{judged_cells}}
WHERE reason IS NOT NULL

-- The rows of sheet_rows that load.
WITH source_rows AS (SELECT *, false AS legacy FROM sheet_rows)
SELECT concat_ws('/', upload_id,
                 CASE tag WHEN 1 THEN 'harvest' WHEN 14 THEN 'forecast' ELSE tag::varchar END,
                 row_no) AS row_id,
       *
FROM {{judged_rows}}
WHERE reason IS NULL

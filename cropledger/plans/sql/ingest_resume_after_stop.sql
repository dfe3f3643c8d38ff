WITH chosen_files AS {{new_files}}, loaded_rows AS {{imported_rows}}, added AS {{file_totals}},
counts (table_name, stored, loaded) AS (
    SELECT 'uploads', count(*), (SELECT count(*) FROM added) FROM uploads
    UNION ALL
    SELECT 'harvest', count(*), (SELECT sum(harvest_rows) FROM added)
    FROM harvest SEMI JOIN uploads USING (upload_id)
    UNION ALL
    SELECT 'movements', count(*), (SELECT sum(movement_rows) FROM added)
    FROM movements SEMI JOIN uploads USING (upload_id)
    UNION ALL
    SELECT 'forecast', count(*), (SELECT sum(forecast_rows) FROM added)
    FROM forecast SEMI JOIN uploads USING (upload_id)
)
SELECT phase, table_name,
       CAST(stored + if(phase = 'stopped', 0, coalesce(loaded, 0)) AS bigint) AS visible_rows,
       visible_rows AS distinct_ids
FROM (SELECT unnest(['stopped', 'resumed', 'repeated']) AS phase, * FROM counts)

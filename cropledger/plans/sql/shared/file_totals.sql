-- Counts and sums of loaded_rows for each file in chosen_files.
SELECT f.path, f.filename, f.farm, f.stamp,
       count(*) FILTER (reason IS NULL AND tag = 1) AS harvest_rows,
       count(*) FILTER (reason IS NULL AND tag BETWEEN 2 AND 13) AS movement_rows,
       count(*) FILTER (reason IS NULL AND tag = 14) AS forecast_rows,
       count(reason) AS rejected_rows,
       coalesce(sum(q['harvest_kg']) FILTER (reason IS NULL), 0) AS harvest_kg,
       coalesce(sum(q['premium_stock']) FILTER (reason IS NULL), 0) AS premium_stock,
       coalesce(sum(q['standard_out']) FILTER (reason IS NULL), 0) AS standard_out,
       coalesce(sum(q['day_1']) FILTER (reason IS NULL), 0) AS day_1
FROM chosen_files f LEFT JOIN loaded_rows r ON r.upload_id = f.path
GROUP BY ALL

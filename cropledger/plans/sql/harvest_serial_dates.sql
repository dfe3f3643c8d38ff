WITH numbered AS (
    SELECT *, try_cast(regexp_extract(harvest_date, '^([0-9]+)(\.[0-9]+)?$', 1) AS int) AS whole,
           CASE WHEN whole BETWEEN 61 AND 2957003 THEN whole END AS serial
    FROM harvest
)
SELECT row_id, harvest_date, DATE '1899-12-30' + serial AS picked_on,
       DATE '1904-01-01' + serial AS picked_on_1904,
       CAST({{report_date}} - picked_on AS int) AS days_before_report
FROM numbered

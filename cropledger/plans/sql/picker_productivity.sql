WITH lines AS (
    SELECT *, list_distinct([nullif(trim(name, {{spaces}} || chr(12288)), '')
                             FOR name IN regexp_split_to_array(picker, '[,，、]')]) AS names
    FROM {{current_harvest}}
    WHERE harvest_kg > 0
)
SELECT farm, name AS picker, CAST(date_trunc('week', report_date) AS date) AS week_start,
       count(*) AS line_count, count(DISTINCT report_date) AS days_worked,
       sum(harvest_kg / len(names)) AS credited_kg, credited_kg / days_worked AS kg_per_day
FROM (SELECT *, unnest(names) AS name FROM lines)
GROUP BY 1, 2, 3

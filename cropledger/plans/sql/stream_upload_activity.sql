WITH entries AS (
    SELECT *, count(DISTINCT stamp) OVER (PARTITION BY farm, report_date) AS versions
    FROM (SELECT *, {{report_date}} AS report_date FROM uploads)
    WHERE report_date IS NOT NULL
)
SELECT report_date, count(*) AS upload_count, count(DISTINCT lower(filename)) AS file_count,
       count(DISTINCT farm) AS farm_count,
       count(DISTINCT farm) FILTER (versions > 1) AS revising_farms, max(stamp) AS last_stamp
FROM entries
GROUP BY report_date

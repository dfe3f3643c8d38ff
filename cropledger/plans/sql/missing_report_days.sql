WITH reported AS (
    SELECT DISTINCT farm, {{report_date}} AS day FROM uploads WHERE day IS NOT NULL
), expected AS (
    SELECT farm, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS date) AS day,
           last_day
    FROM (SELECT farm, min(day) AS first_day, (SELECT max(day) FROM reported) AS last_day
          FROM reported GROUP BY farm)
), missing AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY farm ORDER BY day) AS int) AS gap
    FROM expected ANTI JOIN reported USING (farm, day)
)
SELECT farm, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS int) AS days_missing,
       bool_or(day = last_day) AS still_open
FROM missing
GROUP BY farm, gap

WITH figures AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS lead_days,
           unnest([day_1, day_2, day_3, day_4, day_5]) AS expected
    FROM {{dated_forecast}}
), newest AS (
    SELECT *, report_date + lead_days AS target_date
    FROM figures
    WHERE expected IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY farm, product_code, target_date
                               ORDER BY stamp DESC, row_id DESC) = 1
)
SELECT target_date, product_code, sum(expected) AS expected_kg, count(*) AS farm_count,
       max(lead_days) AS max_lead_days
FROM newest
GROUP BY ALL

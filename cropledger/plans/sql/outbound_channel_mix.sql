WITH flows AS (
    SELECT CAST(date_trunc('week', report_date) AS date) AS week_start,
           coalesce(category_name, '') AS category_name,
           unnest(['premium_out_picked', 'premium_out_group', 'premium_out_transfer',
                   'standard_out_daily', 'standard_out_transfer']) AS channel,
           unnest(if(sheet = 8,
                     [premium_out_picked, premium_out_group, premium_out_transfer, 0, 0],
                     [0, 0, 0, standard_out_daily, standard_out_transfer])) AS sent
    FROM {{summary_rows}} LEFT JOIN {{catalogue}} USING (product_code)
    WHERE sheet IN (8, 11)
), sums AS (
    SELECT week_start, category_name, channel, coalesce(sum(sent), 0) AS kg FROM flows GROUP BY ALL
)
SELECT *, CASE WHEN sum(kg) OVER same_week > 0 THEN kg / sum(kg) OVER same_week END AS kg_share
FROM sums
WINDOW same_week AS (PARTITION BY week_start, category_name)

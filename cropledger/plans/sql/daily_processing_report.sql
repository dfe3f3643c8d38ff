SELECT *,
       CASE WHEN premium_processed + standard_processed > 0
            THEN premium_processed / (premium_processed + standard_processed) END AS premium_share
FROM (
    SELECT report_date, product_code, product_name, category_name, count(*) AS farm_count,
           coalesce(sum(premium_processed), 0) AS premium_processed,
           coalesce(sum(standard_processed), 0) AS standard_processed
    FROM {{current_snapshots}} JOIN {{catalogue}} USING (product_code)
    GROUP BY ALL
)

WITH purchases AS (
    SELECT farm, CAST(date_trunc('month', report_date) AS date) AS month_start,
           unnest(['vip', 'catering', 'gift']) AS channel,
           unnest([vip_kg, catering_kg, gift_kg]) AS bought,
           upper(trim(unnest([vip_customer, catering_customer, gift_customer]), {{spaces}}))
               AS customer
    FROM {{current_movements}}
    WHERE sheet = 9
)
SELECT month_start, channel,
       CAST(row_number() OVER (PARTITION BY month_start, channel
                               ORDER BY sum(bought) DESC, customer) AS int) AS place,
       customer, sum(bought) AS kg, count(*) AS purchase_count, count(DISTINCT farm) AS farm_count
FROM purchases
WHERE bought > 0 AND customer != ''
GROUP BY month_start, channel, customer
QUALIFY place <= 10

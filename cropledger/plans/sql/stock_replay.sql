WITH RECURSIVE days AS MATERIALIZED (
    SELECT farm, product_code, report_date, coalesce(premium_opening, 0) AS opening,
           coalesce(premium_stock, 0) AS reported,
           list_sum([premium_stock_local_in, premium_stock_transfer_in,
                     -premium_stock_out, -expired_loss, 0]) AS net_kg,
           row_number() OVER (PARTITION BY farm, product_code ORDER BY report_date) AS day_no
    FROM {{summary_rows}}
    WHERE sheet = 4
), replayed AS (
    SELECT *, opening + net_kg AS balance FROM days WHERE day_no = 1
    UNION ALL
    SELECT d.*, greatest(r.balance, 0) + d.net_kg
    FROM replayed r
    JOIN days d ON d.farm = r.farm AND d.product_code = r.product_code AND d.day_no = r.day_no + 1
)
SELECT farm, product_code, report_date, net_kg, greatest(balance, 0) AS replayed_kg,
       greatest(-balance, 0) AS shortfall_kg, reported - replayed_kg AS drift_kg
FROM replayed

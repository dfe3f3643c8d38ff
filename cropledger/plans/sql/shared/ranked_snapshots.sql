-- Snapshots with a precedence: the least one of any set is its latest row.
SELECT *, {{report_date}} AS report_date,
       row_number() OVER (
           ORDER BY stamp DESC, premium_processed DESC NULLS LAST,
                    standard_processed DESC NULLS LAST, premium_stock DESC NULLS LAST,
                    premium_out DESC NULLS LAST, standard_stock DESC NULLS LAST,
                    standard_out DESC NULLS LAST, forecast_tomorrow DESC NULLS LAST
       ) AS precedence
FROM farm_snapshots

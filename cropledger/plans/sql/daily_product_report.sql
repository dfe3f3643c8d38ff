SELECT * FROM {{one_day_report}}

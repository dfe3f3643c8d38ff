SELECT * FROM {{day_reports}}

SELECT * EXCLUDE (seq) FROM {{day_reports}}

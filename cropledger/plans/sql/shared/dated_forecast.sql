SELECT * FROM (SELECT *, {{report_date}} AS report_date FROM forecast) WHERE report_date IS NOT NULL

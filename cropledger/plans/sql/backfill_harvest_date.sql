SELECT * REPLACE (concat_ws('-', stamp[1:4], stamp[5:6], stamp[7:8]) AS harvest_date) FROM harvest

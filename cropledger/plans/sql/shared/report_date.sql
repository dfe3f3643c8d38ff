-- The date of the column stamp, if it is a real date plus an hour from 00 to 24.
CASE WHEN regexp_full_match(stamp, '[0-9]{8}([01][0-9]|2[0-4])') AND stamp >= '0001'
     THEN CAST(try_strptime(left(stamp, 8), '%Y%m%d') AS date) END

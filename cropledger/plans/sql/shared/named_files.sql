-- Every dropped file with what its name says, and the first test of its name that it fails.
WITH named AS (
    SELECT *, string_split(path, '/')[-1] AS filename FROM landing_files
), headed AS (
    SELECT *, CASE WHEN contains(filename, '每') THEN string_split(filename, '每')[1] END AS head
    FROM named
), stamped AS (
    SELECT *, nullif(regexp_extract(head, '[0-9]{10}$'), '') AS stamp FROM headed
)
SELECT * EXCLUDE (head),
       CASE WHEN stamp IS NOT NULL THEN replace(left(head, length(head) - 10), '农场', '') END AS farm,
       CASE WHEN NOT ends_with(filename, 'xls') THEN 'not_xls'
            WHEN NOT contains(filename, '每日采收表') THEN 'wrong_report'
            WHEN {{report_date}} IS NULL OR ends_with(stamp, '24') THEN 'bad_stamp' END AS problem
FROM stamped

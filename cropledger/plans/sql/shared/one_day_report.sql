WITH wanted AS (SELECT '20160415' AS digits, '' AS only_farm, '' AS only_category)
SELECT * EXCLUDE (digits, only_farm, only_category) FROM {{wanted_reports}}

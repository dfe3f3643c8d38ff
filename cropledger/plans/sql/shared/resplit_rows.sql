-- The rows of layout v3 as the legacy importer saw them.
SELECT * REPLACE (
           string_split(coalesce(array_to_string([coalesce(c, '') FOR c IN cells], ','), ''), ',')
           AS cells),
       true AS legacy
FROM sheet_rows
WHERE layout = 'v3'

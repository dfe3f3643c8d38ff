WITH legacy_facts AS (
    WITH source_rows AS {{resplit_rows}}
    SELECT farm, sheet_name, true AS legacy
    FROM {{judged_rows}} LEFT JOIN {{fatal_rows}} USING (upload_id, sheet_name)
    WHERE reason IS NULL AND (cause IS NULL OR (cause = 'short_row' AND row_no < fatal_row_no))
)
SELECT farm, sheet_name, count(*) FILTER (NOT legacy) AS loaded_rows,
       count(*) FILTER (legacy) AS legacy_rows, loaded_rows - legacy_rows AS recovered_rows
FROM (FROM legacy_facts UNION ALL SELECT farm, sheet_name, false FROM {{facts}} WHERE layout = 'v3')
GROUP BY farm, sheet_name

WITH named AS (
    SELECT upload_id, first(layout ORDER BY stamp, farm, filename, layout NULLS FIRST) AS named_layout
    FROM archive_rows
    GROUP BY ALL
)
SELECT upload_id, named_layout, detected_layout,
       detected_layout != lower(trim(coalesce(named_layout, ''), ' ')) AS is_mislabelled
FROM named LEFT JOIN {{detected_layouts}} USING (upload_id)

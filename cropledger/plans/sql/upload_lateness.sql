SELECT farm, count(*) AS file_count, count(*) FILTER (delay > 86400) AS late_files,
       count(*) FILTER (delay < 0) AS early_files, median(delay) AS median_delay_seconds,
       CAST(max(delay) AS bigint) AS max_delay_seconds
FROM (
    SELECT farm,
           floor((epoch_us(modified_at) - epoch_us(try_strptime(stamp, '%Y%m%d%H'))) / 1e6) AS delay
    FROM {{named_files}}
    WHERE problem IS NULL
)
GROUP BY farm

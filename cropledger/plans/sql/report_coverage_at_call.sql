WITH shifted AS (
    SELECT DISTINCT *, replace(day_param, '-', '') AS digits,
           make_timestamp(epoch_us(requested_at)) + INTERVAL 8 HOUR AS local_time
    FROM report_requests
), calls AS (
    SELECT request_id, strftime(local_time, '%Y%m%d%H') AS reached,
           CASE WHEN coalesce(day_param, '') = '' THEN local_time::DATE
                WHEN regexp_full_match(digits, '[0-9]{8}') AND digits >= '0001'
                THEN try_strptime(digits, '%Y%m%d')::DATE END AS report_date,
           ['北京', '上海', '广州', '成都', '惠州', '扬州', '云南', '山东'][
               list_position(['1', '2', '3', '4', '5', '6', '7', '8'], farm_param)] AS chosen
    FROM shifted
), farms AS (
    SELECT farm, left(stamp, 8) AS digits, min(stamp) AS first_stamp, max(stamp) AS last_stamp
    FROM uploads
    WHERE regexp_full_match(stamp, '[0-9]{8}([01][0-9]|2[0-4])')
    GROUP BY ALL
)
SELECT request_id, report_date, count(farm) AS farms_eventually,
       count(*) FILTER (first_stamp <= reached) AS farms_reported,
       count(*) FILTER (last_stamp <= reached) AS farms_final
FROM calls
LEFT JOIN farms ON digits = strftime(report_date, '%Y%m%d') AND farm = coalesce(chosen, farm)
GROUP BY ALL

-- What each call of the report page asks for.
WITH typed AS (
    SELECT DISTINCT *,
           CASE WHEN day_param != '' THEN replace(day_param, '-', '')
                ELSE strftime(make_timestamp(epoch_us(requested_at)), '%Y%m%d')
           END || '00' AS stamp
    FROM report_requests
)
SELECT request_id,
       CASE WHEN {{report_date}} IS NOT NULL THEN left(stamp, 8) END AS digits,
       CASE farm_param WHEN '1' THEN '北京' WHEN '2' THEN '上海' WHEN '3' THEN '广州'
                       WHEN '4' THEN '成都' WHEN '5' THEN '惠州' WHEN '6' THEN '扬州'
                       WHEN '7' THEN '云南' WHEN '8' THEN '山东' ELSE '' END AS only_farm,
       CASE category_param WHEN '1' THEN '根茎类' WHEN '2' THEN '叶菜' WHEN '3' THEN '果菜'
                           ELSE '' END AS only_category,
       CASE WHEN regexp_full_match(page_param, '0*[1-9][0-9]*') THEN try_cast(page_param AS int)
            ELSE 1 END AS page
FROM typed

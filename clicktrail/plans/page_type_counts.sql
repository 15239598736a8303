SELECT CAST(make_timestamp((timestamp // 86400000) * 86400000000) AS DATE) AS day,
       pageType AS page_type, count(*) AS events
FROM event_log GROUP BY 1, 2

SELECT timestamp,
       strftime(make_timestamp((timestamp // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') AS event_time
FROM event_log

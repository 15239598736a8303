SELECT DISTINCT CAST(make_timestamp("timestamp" * 1000) AS DATE) AS event_day, *
FROM event_log

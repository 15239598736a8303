SELECT CAST(make_timestamp((timestamp // 86400000) * 86400000000) AS DATE) AS day,
       count(DISTINCT partyId) AS active_users
FROM event_log WHERE partyId IS NOT NULL GROUP BY 1

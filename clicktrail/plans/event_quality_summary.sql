SELECT CAST(make_timestamp((timestamp // 86400000) * 86400000000) AS DATE) AS day,
       count(*) AS events,
       count(*) FILTER (WHERE detectedDuplicate) AS duplicates,
       count(*) FILTER (WHERE detectedCorruption) AS corrupt,
       count(*) FILTER (WHERE sessionId IS NULL) AS no_session
FROM event_log GROUP BY 1

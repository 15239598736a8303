SELECT sessionId AS session_id, count(*) AS events
FROM event_log WHERE sessionId IS NOT NULL
GROUP BY sessionId ORDER BY events DESC, sessionId ASC LIMIT 1

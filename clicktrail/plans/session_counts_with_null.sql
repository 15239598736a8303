SELECT sessionId AS session_id, count(*) AS events FROM event_log GROUP BY sessionId

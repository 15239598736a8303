SELECT sessionId AS session_id FROM event_log WHERE sessionId IS NOT NULL

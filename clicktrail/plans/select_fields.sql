SELECT sessionId, location, timestamp FROM event_log

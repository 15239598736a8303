SELECT * FROM event_log

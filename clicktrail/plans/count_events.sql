SELECT count(*) AS total_events FROM event_log

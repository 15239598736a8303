SELECT to_json(e) AS json FROM event_log e

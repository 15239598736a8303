SELECT timestamp, location FROM event_log WHERE location IS NOT NULL

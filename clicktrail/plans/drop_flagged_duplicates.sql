SELECT * FROM event_log WHERE NOT detectedDuplicate

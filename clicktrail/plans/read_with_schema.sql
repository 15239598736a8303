SELECT *, false AS consentGiven, CAST(NULL AS VARCHAR) AS campaign FROM event_log

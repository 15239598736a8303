SELECT location, count(*) AS sessions FROM event_log
WHERE firstInSession AND location IS NOT NULL GROUP BY location

WITH views AS (
  SELECT DISTINCT * FROM event_log
  WHERE eventType = 'pageView' AND NOT detectedDuplicate AND sessionId IS NOT NULL AND location IS NOT NULL),
steps AS (
  SELECT location, lag(location) OVER w AS earlier, lead(location) OVER w AS later
  FROM views WINDOW w AS (PARTITION BY sessionId ORDER BY timestamp, location))
SELECT from_page, to_page, count(*) AS moves
FROM (SELECT earlier AS from_page, location AS to_page FROM steps
      UNION ALL SELECT location, NULL FROM steps WHERE later IS NULL) GROUP BY ALL

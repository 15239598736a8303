WITH top AS (
  SELECT sessionId FROM event_log WHERE sessionId IS NOT NULL
  GROUP BY sessionId ORDER BY count(*) DESC, sessionId ASC LIMIT 1
)
SELECT e.* FROM event_log e JOIN top t ON e.sessionId = t.sessionId

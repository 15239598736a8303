WITH top AS (
  SELECT sessionId FROM event_log WHERE sessionId IS NOT NULL
  GROUP BY sessionId ORDER BY count(*) DESC, sessionId ASC LIMIT 1
), ordered AS (
  SELECT e.location, e.timestamp,
         row_number() OVER (ORDER BY e.timestamp, e.location ASC NULLS LAST) AS position
  FROM event_log e JOIN top t ON e.sessionId = t.sessionId
)
SELECT CAST(position AS INTEGER) AS position, location, timestamp FROM ordered WHERE position <= 10

WITH counts AS (
  SELECT sessionId, count(*) AS events FROM event_log
  WHERE sessionId IS NOT NULL GROUP BY sessionId
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, sessionId ASC) AS INTEGER) AS rank,
       sessionId AS session_id, events
FROM counts ORDER BY events DESC, sessionId ASC LIMIT 10

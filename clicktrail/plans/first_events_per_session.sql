WITH ordered AS (
  SELECT sessionId, location, timestamp,
         row_number() OVER (PARTITION BY sessionId ORDER BY timestamp, location ASC NULLS LAST) AS position
  FROM event_log WHERE sessionId IS NOT NULL
)
SELECT sessionId AS session_id, CAST(position AS INTEGER) AS position, location, timestamp
FROM ordered WHERE position <= 10

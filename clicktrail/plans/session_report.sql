WITH total AS (SELECT count(*) AS total_events FROM event_log),
top AS (
  SELECT sessionId, count(*) AS n FROM event_log WHERE sessionId IS NOT NULL
  GROUP BY sessionId ORDER BY n DESC, sessionId ASC LIMIT 1
), ordered AS (
  SELECT t.sessionId, t.n, e.location, e.timestamp,
         row_number() OVER (ORDER BY e.timestamp, e.location ASC NULLS LAST) AS position
  FROM event_log e JOIN top t ON e.sessionId = t.sessionId
), firsts AS (SELECT * FROM ordered WHERE position <= 10)
SELECT total.total_events, f.sessionId AS session_id, f.n AS session_events,
       CAST(f.position AS INTEGER) AS position,
       strftime(make_timestamp((f.timestamp // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') AS event_time,
       f.timestamp, f.location
FROM total LEFT JOIN firsts f ON TRUE

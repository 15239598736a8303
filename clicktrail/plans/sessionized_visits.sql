WITH gaps AS (
  SELECT partyId, timestamp, sessionId,
         timestamp - lag(timestamp) OVER (PARTITION BY partyId ORDER BY timestamp) AS gap
  FROM event_log WHERE partyId IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY partyId ORDER BY timestamp) AS visit FROM gaps),
shared AS (
  SELECT sessionId, count(DISTINCT (partyId, visit)) AS visits FROM numbered WHERE sessionId IS NOT NULL GROUP BY 1)
SELECT partyId AS party_id, min(timestamp) AS visit_start, max(timestamp) AS visit_end, count(*) AS events,
       count(DISTINCT n.sessionId) AS sessions,
       count(DISTINCT n.sessionId) = 1 AND max(visits) = 1 AS same_as_session
FROM numbered n LEFT JOIN shared s ON n.sessionId = s.sessionId GROUP BY partyId, visit

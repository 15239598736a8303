SELECT partyId AS party_id, count(DISTINCT sessionId) AS sessions, count(*) AS events
FROM event_log WHERE partyId IS NOT NULL GROUP BY partyId

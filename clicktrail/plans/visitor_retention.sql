WITH days AS (
  SELECT DISTINCT partyId, CAST(make_timestamp(timestamp * 1000) AS DATE) AS day
  FROM event_log WHERE partyId IS NOT NULL),
firsts AS (SELECT partyId, min(day) AS first_day FROM days GROUP BY 1)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS visitors
FROM days JOIN firsts USING (partyId) GROUP BY ALL

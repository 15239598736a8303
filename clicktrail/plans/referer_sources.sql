WITH openers AS (
  SELECT sessionId, location, regexp_extract(referer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1) AS authority
  FROM referred_log WHERE firstInSession AND sessionId IS NOT NULL)
SELECT nullif(lower(regexp_replace(regexp_replace(authority, '^.*@', '', 's'), ':[0-9]*$', '')), '') AS referer_host,
       location AS landing_page, count(DISTINCT sessionId) AS visits
FROM openers GROUP BY ALL

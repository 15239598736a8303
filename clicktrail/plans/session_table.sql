WITH rows AS (
    SELECT DISTINCT * FROM event_log WHERE NOT detectedDuplicate AND sessionId IS NOT NULL
)
SELECT sessionId AS session_id,
       first(partyId ORDER BY timestamp, partyId) FILTER (partyId IS NOT NULL) AS party_id,
       min(timestamp) AS started, max(timestamp) AS ended, count(*) AS events,
       count(*) FILTER (eventType = 'pageView') AS page_views,
       first(location ORDER BY timestamp, location)
           FILTER (eventType = 'pageView' AND location IS NOT NULL) AS entry_page,
       first(location ORDER BY timestamp DESC, location DESC)
           FILTER (eventType = 'pageView' AND location IS NOT NULL) AS exit_page,
       first(referer ORDER BY timestamp, referer) FILTER (firstInSession AND referer IS NOT NULL) AS referer,
       first(userAgentFamily ORDER BY timestamp, userAgentFamily)
           FILTER (userAgentFamily IS NOT NULL) AS browser,
       first(userAgentDeviceCategory ORDER BY timestamp, userAgentDeviceCategory)
           FILTER (userAgentDeviceCategory IS NOT NULL) AS device
FROM rows GROUP BY sessionId

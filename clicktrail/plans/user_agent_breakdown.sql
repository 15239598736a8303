SELECT userAgentFamily AS family, userAgentDeviceCategory AS device_category,
       count(*) AS events, count(DISTINCT partyId) AS visitors
FROM event_log GROUP BY 1, 2

SELECT date_trunc('hour', make_timestamp(timestamp * 1000)) AS hour, pageType AS page_type, count(*) AS views
FROM event_log WHERE eventType = 'pageView' GROUP BY ALL

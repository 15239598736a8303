WITH views AS (
    SELECT DISTINCT * FROM event_log
    WHERE eventType = 'pageView' AND NOT detectedDuplicate AND sessionId IS NOT NULL
), times AS (
    SELECT sessionId, timestamp, lead(timestamp) OVER (PARTITION BY sessionId ORDER BY timestamp) AS next
    FROM (SELECT DISTINCT sessionId, timestamp FROM views)
)
SELECT javaPackage AS java_package, javaType AS java_type, count(*) AS views,
       count(*) FILTER (next IS NULL) AS exits, median(next - timestamp)::DOUBLE AS median_ms
FROM views JOIN times USING (sessionId, timestamp)
WHERE javaPackage IS NOT NULL AND javaType IS NOT NULL
GROUP BY ALL

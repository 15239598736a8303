SELECT javaPackage AS java_package, javaType AS java_type, count(*) AS views
FROM event_log
WHERE eventType = 'pageView' AND javaPackage IS NOT NULL AND NOT detectedDuplicate
GROUP BY 1, 2

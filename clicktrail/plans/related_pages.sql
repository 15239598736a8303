WITH pages AS (
    SELECT DISTINCT sessionId, javaPackage AS package, javaType AS type
    FROM event_log
    WHERE eventType = 'pageView' AND sessionId IS NOT NULL
      AND javaPackage IS NOT NULL AND javaType IS NOT NULL
), together AS (
    SELECT a.package AS java_package, a.type AS java_type,
           b.package AS related_package, b.type AS related_type, count(*) AS sessions
    FROM pages a JOIN pages b USING (sessionId)
    WHERE a.package <> b.package OR a.type <> b.type
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY java_package, java_type
                                 ORDER BY sessions DESC, related_package, related_type) AS rank
    FROM together
)
SELECT java_package, java_type, rank, related_package, related_type, sessions
FROM ranked
WHERE rank <= 10

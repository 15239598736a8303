WITH mapped AS (
WITH t AS (
  SELECT *,
         regexp_replace(viewport_w, '^\s+|\s+$', '', 'g') AS vw,
         regexp_replace(viewport_h, '^\s+|\s+$', '', 'g') AS vh,
         regexp_replace(screen_w, '^\s+|\s+$', '', 'g') AS sw,
         regexp_replace(screen_h, '^\s+|\s+$', '', 'g') AS sh
  FROM hits WHERE remote_host IS NOT NULL
)
SELECT hit_id, ts_ms AS timestamp, remote_host AS remoteHost, referer, url AS location,
       CASE WHEN regexp_full_match(vw, '[+-]?[0-9]+') THEN TRY_CAST(vw AS INTEGER) END AS viewportPixelWidth,
       CASE WHEN regexp_full_match(vh, '[+-]?[0-9]+') THEN TRY_CAST(vh AS INTEGER) END AS viewportPixelHeight,
       CASE WHEN regexp_full_match(sw, '[+-]?[0-9]+') THEN TRY_CAST(sw AS INTEGER) END AS screenPixelWidth,
       CASE WHEN regexp_full_match(sh, '[+-]?[0-9]+') THEN TRY_CAST(sh AS INTEGER) END AS screenPixelHeight,
       party_id AS partyId, session_id AS sessionId, page_view_id AS pageViewId,
       coalesce(event_type, 'unknown') AS eventType, user_agent AS userAgentString
FROM t
), dup AS (
SELECT hit_id,
       row_number() OVER (PARTITION BY party_id, session_id, page_view_id, event_type
                          ORDER BY ts_ms, hit_id) > 1 AS detected_duplicate
FROM hits
), cor AS (
WITH t AS (
  SELECT hit_id, url,
         regexp_replace(viewport_w, '^\s+|\s+$', '', 'g') AS vw,
         regexp_replace(viewport_h, '^\s+|\s+$', '', 'g') AS vh,
         regexp_replace(screen_w, '^\s+|\s+$', '', 'g') AS sw,
         regexp_replace(screen_h, '^\s+|\s+$', '', 'g') AS sh
  FROM hits
)
SELECT hit_id,
       coalesce(url IS NOT NULL AND (regexp_matches(url, '[\x00-\x20\x7F]')
                OR strpos(regexp_replace(url, '%[0-9A-Fa-f]{2}', '', 'g'), '%') > 0), false)
       OR coalesce(regexp_full_match(vw, '-0*[1-9][0-9]*'), false)
       OR coalesce(regexp_full_match(vh, '-0*[1-9][0-9]*'), false)
       OR coalesce(regexp_full_match(sw, '-0*[1-9][0-9]*'), false)
       OR coalesce(regexp_full_match(sh, '-0*[1-9][0-9]*'), false) AS detected_corruption
FROM t
), fis AS (
SELECT hit_id,
       CASE WHEN session_id IS NULL THEN false
            ELSE row_number() OVER (PARTITION BY session_id ORDER BY ts_ms, hit_id) = 1
       END AS first_in_session
FROM hits
), ua AS (
WITH matched AS (
  SELECT h.hit_id, h.user_agent, r.*,
         row_number() OVER (PARTITION BY h.hit_id ORDER BY r.rule_order) AS k
  FROM hits h JOIN ua_rules r ON regexp_matches(h.user_agent, r.pattern)
), firsts AS (SELECT * FROM matched WHERE k = 1)
SELECT h.hit_id, f.name AS ua_name, f.family AS ua_family, f.vendor AS ua_vendor,
       f.ua_type AS ua_type,
       CASE WHEN regexp_matches(f.user_agent, f.version_pattern)
            THEN regexp_extract(f.user_agent, f.version_pattern, 1) END AS ua_version,
       f.device_category AS ua_device_category, f.os_family AS ua_os_family,
       CASE WHEN regexp_matches(f.user_agent, f.os_version_pattern)
            THEN replace(regexp_extract(f.user_agent, f.os_version_pattern, 1), '_', '.') END AS ua_os_version,
       f.os_vendor AS ua_os_vendor
FROM hits h LEFT JOIN firsts f ON f.hit_id = h.hit_id
), pg AS (
WITH paths AS (
  SELECT hit_id,
         CASE WHEN url IS NOT NULL
               AND regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*')
               AND NOT regexp_matches(url, '[\x00-\x20\x7F]')
               AND strpos(regexp_replace(url, '%[0-9A-Fa-f]{2}', '', 'g'), '%') = 0
              THEN try(url_decode(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1)))
         END AS path
  FROM hits
), matched AS (
  SELECT p.hit_id, p.path, r.*,
         row_number() OVER (PARTITION BY p.hit_id ORDER BY r.rule_order) AS k
  FROM paths p JOIN page_rules r ON regexp_full_match(p.path, r.pattern)
), firsts AS (SELECT * FROM matched WHERE k = 1)
SELECT p.hit_id,
       coalesce(f.page_type, CASE f.page_type_group WHEN 1 THEN regexp_extract(f.path, f.pattern, 1) WHEN 2 THEN regexp_extract(f.path, f.pattern, 2) WHEN 3 THEN regexp_extract(f.path, f.pattern, 3) END) AS page_type,
       CASE f.package_group WHEN 1 THEN regexp_extract(f.path, f.pattern, 1) WHEN 2 THEN regexp_extract(f.path, f.pattern, 2) WHEN 3 THEN regexp_extract(f.path, f.pattern, 3) END AS java_package,
       CASE f.type_group WHEN 1 THEN regexp_extract(f.path, f.pattern, 1) WHEN 2 THEN regexp_extract(f.path, f.pattern, 2) WHEN 3 THEN regexp_extract(f.path, f.pattern, 3) END AS java_type
FROM paths p LEFT JOIN firsts f ON f.hit_id = p.hit_id
)
SELECT m.hit_id, dup.detected_duplicate AS detectedDuplicate, cor.detected_corruption AS detectedCorruption,
       fis.first_in_session AS firstInSession, m.timestamp, m.remoteHost, m.referer, m.location,
       m.viewportPixelWidth, m.viewportPixelHeight, m.screenPixelWidth, m.screenPixelHeight,
       m.partyId, m.sessionId, m.pageViewId, m.eventType, m.userAgentString,
       ua.ua_name AS userAgentName, ua.ua_family AS userAgentFamily, ua.ua_vendor AS userAgentVendor,
       ua.ua_type AS userAgentType, ua.ua_version AS userAgentVersion,
       ua.ua_device_category AS userAgentDeviceCategory, ua.ua_os_family AS userAgentOsFamily,
       ua.ua_os_version AS userAgentOsVersion, ua.ua_os_vendor AS userAgentOsVendor,
       pg.page_type AS pageType, pg.java_package AS javaPackage, pg.java_type AS javaType
FROM mapped m
JOIN dup USING (hit_id) JOIN cor USING (hit_id) JOIN fis USING (hit_id)
JOIN ua USING (hit_id) JOIN pg USING (hit_id)

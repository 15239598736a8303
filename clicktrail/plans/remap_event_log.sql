WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS hit_id, * FROM event_log),
hits AS (SELECT hit_id, location AS url, userAgentString AS user_agent FROM numbered),
pages AS (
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
),
agents AS (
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
)
SELECT e.* EXCLUDE (hit_id) REPLACE (
  ua_name AS userAgentName, ua_family AS userAgentFamily, ua_vendor AS userAgentVendor, ua_type AS userAgentType, ua_version AS userAgentVersion, ua_device_category AS userAgentDeviceCategory, ua_os_family AS userAgentOsFamily, ua_os_version AS userAgentOsVersion, ua_os_vendor AS userAgentOsVendor, page_type AS pageType, java_package AS javaPackage, java_type AS javaType)
FROM numbered e JOIN pages p USING (hit_id) JOIN agents a USING (hit_id)

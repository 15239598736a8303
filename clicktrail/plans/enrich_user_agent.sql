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

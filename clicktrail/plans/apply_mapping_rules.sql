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

WITH paths AS (
  SELECT hit_id,
         CASE WHEN url IS NOT NULL
               AND regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*')
               AND NOT regexp_matches(url, '[\x00-\x20\x7F]')
               AND strpos(regexp_replace(url, '%[0-9A-Fa-f]{2}', '', 'g'), '%') = 0
              THEN try(url_decode(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1)))
         END AS path
  FROM hits
), ruled AS (
  SELECT hit_id, path,
         CASE WHEN regexp_full_match(path, '^/([^/.]+)\.html$') THEN 1
              WHEN regexp_full_match(path, '^/(.+?)/package-summary.html$') THEN 2
              WHEN regexp_full_match(path, '^/(.+)/package-tree\.html$') THEN 3
              WHEN regexp_full_match(path, '^/(.+)/(.+)\.html$') THEN 4 END AS rule
  FROM paths
)
SELECT hit_id, CAST('class' AS VARCHAR) AS page_type, CAST(regexp_extract(path, '^/(.+)/(.+)\.html$', 1) AS VARCHAR) AS java_package, CAST(regexp_extract(path, '^/(.+)/(.+)\.html$', 2) AS VARCHAR) AS java_type
FROM ruled WHERE rule = 4

WITH parts AS (
  SELECT hit_id, url,
         regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*') AS shaped,
         regexp_matches(url, '[\x00-\x20\x7F]') AS bad_char,
         strpos(regexp_replace(url, '%[0-9A-Fa-f]{2}', '', 'g'), '%') > 0 AS bad_escape,
         regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1) AS raw_path
  FROM hits
)
SELECT hit_id,
       CASE WHEN url IS NOT NULL AND shaped AND NOT bad_char AND NOT bad_escape
            THEN try(url_decode(raw_path)) END AS path
FROM parts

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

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

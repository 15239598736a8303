SELECT hit_id,
       row_number() OVER (PARTITION BY party_id, session_id, page_view_id, event_type
                          ORDER BY ts_ms, hit_id) > 1 AS detected_duplicate
FROM hits

SELECT hit_id,
       coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY party_id, session_id, page_view_id, event_type
                                         ORDER BY ts_ms, hit_id) <= 1800000, false) AS detected_duplicate
FROM hits

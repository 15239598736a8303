SELECT hit_id,
       CASE WHEN session_id IS NULL THEN false
            ELSE coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY session_id ORDER BY ts_ms, hit_id) > 1800000, true)
       END AS first_in_session
FROM hits

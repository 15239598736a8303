SELECT hit_id,
       CASE WHEN session_id IS NULL THEN false
            ELSE row_number() OVER (PARTITION BY session_id ORDER BY ts_ms, hit_id) = 1
       END AS first_in_session
FROM hits

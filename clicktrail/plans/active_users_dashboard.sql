WITH vp AS (
  SELECT DISTINCT decode(key) AS visitor, floor((epoch_us(msg_ts) // 1000) / 5000)::BIGINT AS pane
  FROM event_messages WHERE key IS NOT NULL
), bounds AS (SELECT min(pane) + 1 AS lo, max(pane) + 360 AS hi FROM vp),
ticks AS (SELECT range AS tick FROM bounds, range(bounds.lo, bounds.hi + 1)),
counted AS (
  SELECT t.tick, count(DISTINCT vp.visitor) AS n
  FROM ticks t JOIN vp ON vp.pane >= t.tick - 360 AND vp.pane < t.tick
  GROUP BY t.tick
)
SELECT make_timestamp(t.tick * 5000 * 1000) AS window_end, coalesce(c.n, 0)::BIGINT AS active_users
FROM ticks t LEFT JOIN counted c ON c.tick = t.tick

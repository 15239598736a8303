WITH vp AS (
  SELECT DISTINCT partyId, floor(timestamp / 5000)::BIGINT AS pane
  FROM event_log WHERE partyId IS NOT NULL
), bounds AS (SELECT min(pane) + 1 AS lo, max(pane) + 360 AS hi FROM vp),
ticks AS (SELECT range AS tick FROM bounds, range(bounds.lo, bounds.hi + 1)),
hits AS (
  SELECT t.tick, count(DISTINCT vp.partyId) AS n
  FROM ticks t JOIN vp ON vp.pane >= t.tick - 360 AND vp.pane < t.tick
  GROUP BY t.tick
)
SELECT make_timestamp(t.tick * 5000 * 1000) AS window_end, coalesce(h.n, 0)::BIGINT AS active_users
FROM ticks t LEFT JOIN hits h ON h.tick = t.tick

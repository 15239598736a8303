WITH panes AS (
  SELECT floor(timestamp / 15000)::BIGINT AS pane, location, count(*) AS n
  FROM event_log WHERE location IS NOT NULL GROUP BY 1, 2
), sizes(window_minutes, np) AS (VALUES (1, 4), (5, 20), (15, 60)),
spread AS (
  SELECT s.window_minutes, p.pane + r.o AS tick, p.location, p.n
  FROM panes p, sizes s, range(1, 61) r(o) WHERE r.o <= s.np
), counts AS (
  SELECT window_minutes, tick, location, sum(n)::BIGINT AS views FROM spread GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_minutes, tick ORDER BY views DESC, location ASC) AS rank
  FROM counts
)
SELECT CAST(window_minutes AS INTEGER) AS window_minutes, make_timestamp(tick * 15000 * 1000) AS window_end,
       CAST(rank AS INTEGER) AS rank, location, views
FROM ranked WHERE rank <= 5

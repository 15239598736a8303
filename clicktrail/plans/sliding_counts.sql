WITH panes AS (
  SELECT floor(timestamp / 15000)::BIGINT AS pane, location, count(*) AS n
  FROM event_log WHERE location IS NOT NULL GROUP BY 1, 2
), spread AS (
  SELECT pane + o AS tick, location, n FROM panes, range(1, 5) r(o)
)
SELECT make_timestamp(tick * 15000 * 1000) AS window_end, location, sum(n)::BIGINT AS views
FROM spread GROUP BY tick, location

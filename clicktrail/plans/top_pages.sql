WITH counts AS (
  SELECT floor(timestamp / 900000)::BIGINT AS q, location, count(*) AS views
  FROM event_log WHERE location IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY q ORDER BY views DESC, location ASC) AS rank FROM counts
)
SELECT make_timestamp((q + 1) * 900000 * 1000) AS window_end, CAST(rank AS INTEGER) AS rank,
       location, views
FROM ranked WHERE rank <= 5

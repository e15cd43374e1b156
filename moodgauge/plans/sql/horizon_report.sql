WITH latest AS (
  SELECT dimension, key, window_start, window_end, negative, positive, neutral, batch_id
  FROM window_updates
  QUALIFY row_number() OVER (PARTITION BY dimension, key, window_start ORDER BY batch_id DESC) = 1
), a AS (SELECT max(window_start) AS as_of FROM window_updates),
r AS (
  SELECT 'all_day' AS report, 'all' AS dim, 1 AS days UNION ALL
  SELECT 'all_month', 'all', 30 UNION ALL
  SELECT 'all_year', 'all', 365 UNION ALL
  SELECT 'user_day', 'user', 1
)
SELECT r.report, CAST(coalesce(sum(negative) FILTER (WHERE l.window_start IS NOT NULL), 0) AS BIGINT) AS negative,
  CAST(coalesce(sum(positive) FILTER (WHERE l.window_start IS NOT NULL), 0) AS BIGINT) AS positive,
  CAST(coalesce(sum(neutral) FILTER (WHERE l.window_start IS NOT NULL), 0) AS BIGINT) AS neutral
FROM r CROSS JOIN a
LEFT JOIN latest l
  ON l.dimension = r.dim
 AND (r.dim = 'all' OR l.key = (SELECT key FROM latest WHERE dimension = 'user' AND key IS NOT NULL
   GROUP BY key ORDER BY count(*) DESC, key LIMIT 1))
 AND epoch_us(l.window_start) BETWEEN epoch_us(a.as_of) - r.days * 86400000000 AND epoch_us(a.as_of)
GROUP BY r.report

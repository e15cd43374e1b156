WITH latest AS (
  SELECT dimension, key, window_start, window_end, negative, positive, neutral, batch_id
  FROM window_updates
  QUALIFY row_number() OVER (PARTITION BY dimension, key, window_start ORDER BY batch_id DESC) = 1
),
r AS (SELECT DISTINCT * FROM range_requests),
q AS (
  SELECT request_id, route, key, as_of, CASE route WHEN '/lastday' THEN 'all' WHEN '/lastmonth' THEN 'all' WHEN '/lastyear' THEN 'all'
                WHEN '/user' THEN 'user' WHEN '/#' THEN 'hashtag' END AS dim, CASE route WHEN '/lastday' THEN 1 WHEN '/lastmonth' THEN 30 WHEN '/lastyear' THEN 365
                WHEN '/user' THEN 1 WHEN '/#' THEN 1 END AS days FROM r
),
s AS (
  SELECT *, CASE WHEN dim IS NULL THEN 'unknown_route' WHEN as_of IS NULL THEN 'missing_as_of' ELSE 'ok' END AS status
  FROM q
),
m AS (
  SELECT s.request_id,
    CAST(coalesce(sum(negative), 0) AS BIGINT) AS negative,
  CAST(coalesce(sum(positive), 0) AS BIGINT) AS positive,
  CAST(coalesce(sum(neutral), 0) AS BIGINT) AS neutral
  FROM s JOIN latest l
    ON s.status = 'ok' AND l.dimension = s.dim
   AND (s.dim = 'all' OR l.key = s.key)
   AND epoch_us(l.window_start) BETWEEN epoch_us(s.as_of) - s.days * 86400000000 AND epoch_us(s.as_of)
  GROUP BY s.request_id
)
SELECT s.request_id, s.route, s.key, s.as_of, s.status,
  CASE WHEN s.status = 'ok' THEN CAST(coalesce(m.negative, 0) AS BIGINT) END AS negative,
  CASE WHEN s.status = 'ok' THEN CAST(coalesce(m.positive, 0) AS BIGINT) END AS positive,
  CASE WHEN s.status = 'ok' THEN CAST(coalesce(m.neutral, 0) AS BIGINT) END AS neutral
FROM s LEFT JOIN m USING (request_id)

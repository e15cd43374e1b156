WITH d AS (SELECT DISTINCT * FROM window_updates),
o AS (
  SELECT *, lag(negative) OVER w AS pn, lag(positive) OVER w AS pp, lag(neutral) OVER w AS pu,
         row_number() OVER w AS rn
  FROM d
  WINDOW w AS (PARTITION BY dimension, key, window_start ORDER BY batch_id)
)
SELECT batch_id, dimension, key, window_start, window_end, negative, positive, neutral
FROM o
WHERE rn = 1 OR negative <> pn OR positive <> pp OR neutral <> pu

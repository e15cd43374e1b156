WITH d AS (SELECT DISTINCT * FROM window_updates),
e AS (
  SELECT *,
    max(negative) OVER w AS mn, max(positive) OVER w AS mp, max(neutral) OVER w AS mu
  FROM d
  WINDOW w AS (PARTITION BY dimension, key, window_start ORDER BY batch_id
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
r AS (
  SELECT batch_id, dimension, key, window_start, 'bad_dimension' AS rule FROM e
    WHERE dimension NOT IN ('all', 'user', 'hashtag')
  UNION ALL
  SELECT batch_id, dimension, key, window_start, 'bad_key' FROM e
    WHERE (dimension = 'all' AND key IS NOT NULL) OR (dimension = 'user' AND key IS NULL)
  UNION ALL
  SELECT batch_id, dimension, key, window_start, 'bad_window' FROM e
    WHERE epoch_us(window_start) % 10000000 <> 0 OR epoch_us(window_end) <> epoch_us(window_start) + 10000000
  UNION ALL
  SELECT batch_id, dimension, key, window_start, 'bad_count' FROM e
    WHERE least(negative, positive, neutral) < 0 OR (negative = 0 AND positive = 0 AND neutral = 0)
  UNION ALL
  SELECT batch_id, dimension, key, window_start, 'not_monotone' FROM e
    WHERE negative < mn OR positive < mp OR neutral < mu
)
SELECT * FROM r

WITH latest AS (
  SELECT dimension, key, window_start, window_end, negative, positive, neutral, batch_id
  FROM window_updates
  QUALIFY row_number() OVER (PARTITION BY dimension, key, window_start ORDER BY batch_id DESC) = 1
), a AS (SELECT max(window_start) AS as_of FROM window_updates)
SELECT window_start, window_end, negative, positive, neutral
FROM latest, a
WHERE dimension = 'user' AND key = (SELECT key FROM latest WHERE dimension = 'user' AND key IS NOT NULL
   GROUP BY key ORDER BY count(*) DESC, key LIMIT 1)
  AND epoch_us(window_start) BETWEEN epoch_us(a.as_of) - 1 * 86400000000 AND epoch_us(a.as_of)
ORDER BY window_start

WITH latest AS (
  SELECT dimension, key, window_start, window_end, negative, positive, neutral, batch_id
  FROM window_updates
  QUALIFY row_number() OVER (PARTITION BY dimension, key, window_start ORDER BY batch_id DESC) = 1
),
newest AS (SELECT max(window_start) AS t FROM window_updates)
SELECT latest.* FROM latest, newest
WHERE epoch_us(window_start) >= epoch_us(newest.t) - 366 * 86400000000

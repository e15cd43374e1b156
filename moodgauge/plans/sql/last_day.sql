WITH latest AS (
  SELECT dimension, key, window_start, window_end, negative, positive, neutral, batch_id
  FROM window_updates
  QUALIFY row_number() OVER (PARTITION BY dimension, key, window_start ORDER BY batch_id DESC) = 1
), a AS (SELECT max(window_start) AS as_of FROM window_updates)
SELECT CAST(coalesce(sum(negative), 0) AS BIGINT) AS negative,
  CAST(coalesce(sum(positive), 0) AS BIGINT) AS positive,
  CAST(coalesce(sum(neutral), 0) AS BIGINT) AS neutral
FROM latest, a
WHERE dimension = 'all' AND epoch_us(window_start) BETWEEN epoch_us(a.as_of) - 1 * 86400000000 AND epoch_us(a.as_of)

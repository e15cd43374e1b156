WITH latest AS (
  SELECT dimension, key, window_start, window_end, negative, positive, neutral, batch_id
  FROM window_updates
  QUALIFY row_number() OVER (PARTITION BY dimension, key, window_start ORDER BY batch_id DESC) = 1
)
SELECT dimension, key,
  CAST(sum(negative) AS BIGINT) AS negative, CAST(sum(positive) AS BIGINT) AS positive,
  CAST(sum(neutral) AS BIGINT) AS neutral, CAST(count(*) AS BIGINT) AS windows
FROM latest GROUP BY dimension, key

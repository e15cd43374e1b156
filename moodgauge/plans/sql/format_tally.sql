WITH latest AS (
  SELECT dimension, key, window_start, window_end, negative, positive, neutral, batch_id
  FROM window_updates
  QUALIFY row_number() OVER (PARTITION BY dimension, key, window_start ORDER BY batch_id DESC) = 1
)
SELECT dimension, key,
  'Negative = ' || CAST(sum(negative) AS VARCHAR) || ' Positive = ' || CAST(sum(positive) AS VARCHAR)
  || ' Neutral = ' || CAST(sum(neutral) AS VARCHAR) AS text
FROM latest GROUP BY dimension, key

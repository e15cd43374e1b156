WITH latest AS (
  SELECT dimension, key, window_start, window_end, negative, positive, neutral, batch_id
  FROM window_updates
  QUALIFY row_number() OVER (PARTITION BY dimension, key, window_start ORDER BY batch_id DESC) = 1
)
SELECT dimension, key, window_start,
  CAST(json_object('negative', negative, 'positive', positive, 'neutral', neutral) AS VARCHAR) AS value
FROM latest

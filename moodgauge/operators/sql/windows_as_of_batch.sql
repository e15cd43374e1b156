WITH cut AS (SELECT (min(batch_id) + max(batch_id)) // 2 AS b FROM window_updates)
SELECT dimension, key, window_start, window_end, negative, positive, neutral, batch_id
FROM window_updates, cut
WHERE batch_id <= cut.b
QUALIFY row_number() OVER (PARTITION BY dimension, key, window_start ORDER BY batch_id DESC) = 1

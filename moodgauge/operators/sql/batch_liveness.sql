WITH revisions AS (SELECT DISTINCT batch_id, dimension, key, window_start FROM window_updates),
ranked AS (
  SELECT batch_id,
    batch_id = max(batch_id) OVER (PARTITION BY dimension, key, window_start)
      AND window_start >= (SELECT max(window_start) FROM window_updates) - INTERVAL 366 DAY AS live
  FROM revisions
)
SELECT batch_id, count(*) AS total_rows, count(*) FILTER (WHERE live) AS live_rows, count(*) FILTER (WHERE live) = 0 AS removed
FROM ranked
GROUP BY batch_id

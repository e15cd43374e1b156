WITH latest AS (
  SELECT DISTINCT * FROM window_updates
  QUALIFY batch_id = max(batch_id) OVER (PARTITION BY dimension, key, window_start)
),
lengths AS (SELECT unnest([1, 24, 768]) AS hours)
SELECT dimension, key, hours,
  make_timestamptz(epoch_us(window_start) // (hours * 3600000000) * (hours * 3600000000)) AS interval_start,
  CAST(sum(negative) AS BIGINT) AS negative, CAST(sum(positive) AS BIGINT) AS positive, CAST(sum(neutral) AS BIGINT) AS neutral
FROM latest CROSS JOIN lengths
GROUP BY ALL

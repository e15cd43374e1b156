WITH latest AS (
  SELECT dimension, key, window_start, window_end, negative, positive, neutral, batch_id
  FROM window_updates
  QUALIFY row_number() OVER (PARTITION BY dimension, key, window_start ORDER BY batch_id DESC) = 1
), a AS (SELECT max(window_start) AS as_of FROM window_updates)
SELECT dimension, key,
  CAST(coalesce(sum(negative) FILTER (WHERE epoch_us(window_start) BETWEEN epoch_us(a.as_of) - 1 * 86400000000 AND epoch_us(a.as_of)), 0) AS BIGINT) AS day_negative,
  CAST(coalesce(sum(positive) FILTER (WHERE epoch_us(window_start) BETWEEN epoch_us(a.as_of) - 1 * 86400000000 AND epoch_us(a.as_of)), 0) AS BIGINT) AS day_positive,
  CAST(coalesce(sum(neutral) FILTER (WHERE epoch_us(window_start) BETWEEN epoch_us(a.as_of) - 1 * 86400000000 AND epoch_us(a.as_of)), 0) AS BIGINT) AS day_neutral,
  CAST(coalesce(sum(negative) FILTER (WHERE epoch_us(window_start) BETWEEN epoch_us(a.as_of) - 30 * 86400000000 AND epoch_us(a.as_of)), 0) AS BIGINT) AS month_negative,
  CAST(coalesce(sum(positive) FILTER (WHERE epoch_us(window_start) BETWEEN epoch_us(a.as_of) - 30 * 86400000000 AND epoch_us(a.as_of)), 0) AS BIGINT) AS month_positive,
  CAST(coalesce(sum(neutral) FILTER (WHERE epoch_us(window_start) BETWEEN epoch_us(a.as_of) - 30 * 86400000000 AND epoch_us(a.as_of)), 0) AS BIGINT) AS month_neutral,
  CAST(coalesce(sum(negative) FILTER (WHERE epoch_us(window_start) BETWEEN epoch_us(a.as_of) - 365 * 86400000000 AND epoch_us(a.as_of)), 0) AS BIGINT) AS year_negative,
  CAST(coalesce(sum(positive) FILTER (WHERE epoch_us(window_start) BETWEEN epoch_us(a.as_of) - 365 * 86400000000 AND epoch_us(a.as_of)), 0) AS BIGINT) AS year_positive,
  CAST(coalesce(sum(neutral) FILTER (WHERE epoch_us(window_start) BETWEEN epoch_us(a.as_of) - 365 * 86400000000 AND epoch_us(a.as_of)), 0) AS BIGINT) AS year_neutral
FROM latest, a
WHERE epoch_us(window_start) BETWEEN epoch_us(a.as_of) - 365 * 86400000000 AND epoch_us(a.as_of)
GROUP BY dimension, key

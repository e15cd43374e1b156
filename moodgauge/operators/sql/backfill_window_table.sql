WITH keyed AS (
  SELECT 'all' AS dimension, CAST(NULL AS VARCHAR) AS key, event_time, sentiment FROM labelled_tweets
  UNION ALL
  SELECT 'user', nick, event_time, sentiment FROM labelled_tweets WHERE nick IS NOT NULL
  UNION ALL SELECT 'hashtag', nullif(regexp_extract(body, '(?:^|[\x09-\x0D\x20-\x2E\x3A-\x40\x5B-\x60\x7B-\x7E])#([\p{L}0-9_-]+)', 1), ''), event_time, sentiment FROM labelled_tweets
)
SELECT dimension, key, event_time - to_microseconds(epoch_us(event_time) % 10000000) AS window_start,
  event_time - to_microseconds(epoch_us(event_time) % 10000000) + INTERVAL 10 SECOND AS window_end,
  CAST(count(*) FILTER (WHERE CASE WHEN sentiment IN ('POSITIVE', 'VERY_POSITIVE') THEN 'positive'
       WHEN sentiment IN ('NEGATIVE', 'VERY_NEGATIVE') THEN 'negative'
       ELSE 'neutral' END = 'negative') AS BIGINT) AS negative,
  CAST(count(*) FILTER (WHERE CASE WHEN sentiment IN ('POSITIVE', 'VERY_POSITIVE') THEN 'positive'
       WHEN sentiment IN ('NEGATIVE', 'VERY_NEGATIVE') THEN 'negative'
       ELSE 'neutral' END = 'positive') AS BIGINT) AS positive,
  CAST(count(*) FILTER (WHERE CASE WHEN sentiment IN ('POSITIVE', 'VERY_POSITIVE') THEN 'positive'
       WHEN sentiment IN ('NEGATIVE', 'VERY_NEGATIVE') THEN 'negative'
       ELSE 'neutral' END = 'neutral') AS BIGINT) AS neutral
FROM keyed
GROUP BY ALL

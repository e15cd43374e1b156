SELECT CAST(count(*) FILTER (WHERE CASE WHEN sentiment IN ('POSITIVE', 'VERY_POSITIVE') THEN 'positive'
       WHEN sentiment IN ('NEGATIVE', 'VERY_NEGATIVE') THEN 'negative'
       ELSE 'neutral' END = 'negative') AS BIGINT) AS negative,
  CAST(count(*) FILTER (WHERE CASE WHEN sentiment IN ('POSITIVE', 'VERY_POSITIVE') THEN 'positive'
       WHEN sentiment IN ('NEGATIVE', 'VERY_NEGATIVE') THEN 'negative'
       ELSE 'neutral' END = 'positive') AS BIGINT) AS positive,
  CAST(count(*) FILTER (WHERE CASE WHEN sentiment IN ('POSITIVE', 'VERY_POSITIVE') THEN 'positive'
       WHEN sentiment IN ('NEGATIVE', 'VERY_NEGATIVE') THEN 'negative'
       ELSE 'neutral' END = 'neutral') AS BIGINT) AS neutral
FROM labelled_tweets

SELECT sentiment, CASE WHEN sentiment IN ('POSITIVE', 'VERY_POSITIVE') THEN 'positive'
       WHEN sentiment IN ('NEGATIVE', 'VERY_NEGATIVE') THEN 'negative'
       ELSE 'neutral' END AS polarity FROM (SELECT DISTINCT sentiment FROM labelled_tweets)

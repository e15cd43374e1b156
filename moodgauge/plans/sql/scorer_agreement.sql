WITH words AS (SELECT map_from_entries(list((term, weight))) AS m FROM lexicon WHERE kind = 'word'),
negators AS (SELECT coalesce(list(term), []) AS l FROM lexicon WHERE kind = 'negator'),
tokenized AS (SELECT *, regexp_extract_all(lower(body), '\p{L}+') AS toks FROM (SELECT body, sentiment AS stored FROM labelled_tweets)),
scored AS (
  SELECT t.*, coalesce(list_sum(list_transform(t.toks, lambda x, i:
           coalesce(w.m[x], 0) * CASE WHEN i > 1 AND list_contains(n.l, t.toks[i - 1]) THEN -1 ELSE 1 END)), 0) AS score
  FROM tokenized t, words w, negators n
),
labelled AS (
  SELECT * EXCLUDE (toks, score),
    CASE WHEN score >= 3 THEN 'VERY_POSITIVE' WHEN score >= 1 THEN 'POSITIVE' WHEN score = 0 THEN 'NEUTRAL'
         WHEN score >= -2 THEN 'NEGATIVE' ELSE 'VERY_NEGATIVE' END AS sentiment
  FROM scored
)
SELECT CASE WHEN stored IN ('POSITIVE', 'VERY_POSITIVE') THEN 'positive'
       WHEN stored IN ('NEGATIVE', 'VERY_NEGATIVE') THEN 'negative'
       ELSE 'neutral' END AS stored_class, CASE WHEN sentiment IN ('POSITIVE', 'VERY_POSITIVE') THEN 'positive'
       WHEN sentiment IN ('NEGATIVE', 'VERY_NEGATIVE') THEN 'negative'
       ELSE 'neutral' END AS scored_class, CAST(count(*) AS BIGINT) AS rows
FROM labelled GROUP BY ALL

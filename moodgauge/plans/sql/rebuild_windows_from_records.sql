WITH distinct_records AS (
  SELECT * FROM tweet_records
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
),
parsed AS (
  SELECT topic, "partition", "offset", value, "timestamp" AS event_time, try(decode(value)) AS txt
  FROM distinct_records
),
checked AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt::JSON END AS j FROM parsed
),
validated AS (
  SELECT *,
    CASE
      WHEN value IS NULL OR json_type(j) = 'NULL' THEN 'null_record'
      WHEN j IS NULL THEN 'malformed'
      WHEN json_type(j) <> 'OBJECT'
        OR coalesce((SELECT bool_or(e.type IN ('OBJECT', 'ARRAY')) FROM json_each(j) AS e), false)
        OR coalesce(json_type(j, '$.body') NOT IN ('VARCHAR', 'NULL'), false) THEN 'wrong_type'
      WHEN NOT coalesce(list_bool_and(list_transform(json_keys(j), lambda k: k IN ('id', 'timestamp', 'nick', 'body'))), true)
        THEN 'unknown_field'
      WHEN json_type(j, '$.body') IS NULL OR json_type(j, '$.body') = 'NULL' THEN 'missing_body'
    END AS reason
  FROM checked
),
posts AS (
  SELECT topic, "partition", "offset", j->>'$.id' AS id, j->>'$.timestamp' AS "timestamp",
         j->>'$.nick' AS nick, j->>'$.body' AS body, event_time
  FROM validated WHERE reason IS NULL
),
words AS (SELECT map_from_entries(list((term, weight))) AS m FROM lexicon WHERE kind = 'word'),
negators AS (SELECT coalesce(list(term), []) AS l FROM lexicon WHERE kind = 'negator'),
tokenized AS (SELECT *, regexp_extract_all(lower(body), '\p{L}+') AS toks FROM posts),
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
),
keyed AS (
  SELECT 'all' AS dimension, CAST(NULL AS VARCHAR) AS key, event_time, sentiment FROM labelled
  UNION ALL
  SELECT 'user', nick, event_time, sentiment FROM labelled WHERE nick IS NOT NULL
  UNION ALL SELECT 'hashtag', nullif(regexp_extract(body, '(?:^|[\x09-\x0D\x20-\x2E\x3A-\x40\x5B-\x60\x7B-\x7E])#([\p{L}0-9_-]+)', 1), ''), event_time, sentiment FROM labelled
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

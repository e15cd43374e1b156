WITH rated AS (
    SELECT post_id, body, CASE sentiment WHEN 'VERY_NEGATIVE' THEN -2 WHEN 'NEGATIVE' THEN -1 WHEN 'NEUTRAL' THEN 0
           WHEN 'POSITIVE' THEN 1 WHEN 'VERY_POSITIVE' THEN 2 END AS score
    FROM rated_posts WHERE body IS NOT NULL
), words AS (
    SELECT score, unnest(list_distinct(regexp_extract_all(lower(body), '\p{L}+'))) AS term FROM rated WHERE score IS NOT NULL
)
SELECT term, count(*) AS posts, avg(score) AS mean_score
FROM words WHERE term NOT IN (SELECT term FROM lexicon)
GROUP BY term

WITH latest AS (
    SELECT key, window_start, arg_max(negative, batch_id) AS negative, arg_max(positive, batch_id) AS positive,
           arg_max(neutral, batch_id) AS neutral
    FROM window_updates WHERE dimension = 'hashtag' AND key IS NOT NULL
    GROUP BY key, window_start
), days AS (
    SELECT CAST(make_timestamp(epoch_us(window_start)) AS DATE) AS day, key AS tag,
           CAST(sum(negative + positive + neutral) AS BIGINT) AS posts, CAST(sum(negative) AS BIGINT) AS negative,
           CAST(sum(positive) AS BIGINT) AS positive, CAST(sum(neutral) AS BIGINT) AS neutral
    FROM latest GROUP BY 1, 2
), ranked AS (
    SELECT day, rank() OVER (PARTITION BY day ORDER BY posts DESC) AS rank, tag, posts, negative, positive, neutral FROM days
)
SELECT r.*, coalesce(b.posts, 0) AS posts_before
FROM ranked r LEFT JOIN days b ON b.tag = r.tag AND b.day = r.day - 1
WHERE r.rank <= 10

WITH latest AS (
    SELECT dimension, key, window_start, arg_max(negative, batch_id) AS negative, arg_max(positive, batch_id) AS positive,
           arg_max(neutral, batch_id) AS neutral
    FROM window_updates GROUP BY dimension, key, window_start
)
SELECT dimension, key, CAST(make_timestamp(epoch_us(window_start)) AS DATE) AS day,
       CAST(sum(negative) AS BIGINT) AS negative, CAST(sum(positive) AS BIGINT) AS positive,
       CAST(sum(neutral) AS BIGINT) AS neutral, count(*) AS windows
FROM latest GROUP BY 1, 2, 3

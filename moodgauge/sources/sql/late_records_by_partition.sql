WITH d AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM tweet_records
),
m AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM d
)
SELECT topic, "partition", "offset", "timestamp", epoch_us(prior) - epoch_us("timestamp") AS lateness_us
FROM m WHERE epoch_us(prior) - epoch_us("timestamp") > 86390000000

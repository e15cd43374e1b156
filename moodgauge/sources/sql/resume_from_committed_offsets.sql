WITH g AS (
  SELECT group_id FROM (SELECT DISTINCT * FROM consumer_offsets)
  GROUP BY group_id ORDER BY count(*) DESC, group_id LIMIT 1
),
c AS (
  SELECT topic, "partition", arg_max("offset", committed_at) AS committed
  FROM consumer_offsets WHERE group_id = (SELECT group_id FROM g) GROUP BY ALL
),
b AS (SELECT topic, "partition", min("offset") AS lo, max("offset") AS hi FROM tweet_records GROUP BY ALL),
s AS (SELECT b.topic, b."partition", c.committed FROM b JOIN c USING (topic, "partition")
      WHERE c.committed BETWEEN b.lo AND b.hi + 1)
SELECT DISTINCT t.topic, t."partition", t."offset", t."timestamp"
FROM tweet_records t JOIN s USING (topic, "partition")
WHERE t."offset" >= s.committed

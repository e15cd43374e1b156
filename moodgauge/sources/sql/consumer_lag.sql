WITH c AS (
  SELECT group_id, topic, "partition", arg_max("offset", committed_at) AS committed_offset
  FROM consumer_offsets GROUP BY ALL
),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM tweet_records GROUP BY ALL)
SELECT c.group_id, c.topic, c."partition", c.committed_offset, e.end_offset,
  e.end_offset - c.committed_offset AS lag
FROM c LEFT JOIN e USING (topic, "partition")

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
)
SELECT * FROM posts

SELECT 'all' AS dimension, CAST(NULL AS VARCHAR) AS key, id, event_time, sentiment FROM labelled_tweets
UNION ALL
SELECT 'user', nick, id, event_time, sentiment FROM labelled_tweets WHERE nick IS NOT NULL
UNION ALL
SELECT 'hashtag', nullif(regexp_extract(body, '(?:^|[\x09-\x0D\x20-\x2E\x3A-\x40\x5B-\x60\x7B-\x7E])#([\p{L}0-9_-]+)', 1), ''), id, event_time, sentiment FROM labelled_tweets

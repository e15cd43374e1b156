SELECT topic, "partition", "offset", key, value, "timestamp", "timestampType"
FROM tweet_records
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1

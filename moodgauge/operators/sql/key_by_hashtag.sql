SELECT id, body, event_time, sentiment, nullif(regexp_extract(body, '(?:^|[\x09-\x0D\x20-\x2E\x3A-\x40\x5B-\x60\x7B-\x7E])#([\p{L}0-9_-]+)', 1), '') AS key FROM labelled_tweets

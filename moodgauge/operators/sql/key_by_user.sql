SELECT id, nick, event_time, sentiment, nick AS key FROM labelled_tweets WHERE nick IS NOT NULL

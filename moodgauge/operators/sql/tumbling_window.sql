SELECT id, event_time, event_time - to_microseconds(epoch_us(event_time) % 10000000) AS window_start,
  event_time - to_microseconds(epoch_us(event_time) % 10000000) + INTERVAL 10 SECOND AS window_end
FROM labelled_tweets

"""Schemas of the records, posts and tallies the library reads and writes."""

from pyspark.sql import types as T

# A landed topic record: the columns a Kafka source delivers.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Identity of a record: a landed repeat of this triple is the same record.
RECORD_KEY = ["topic", "partition", "offset"]

# The only field names a post's JSON object may carry (compared with case).
POST_FIELDS = ("id", "timestamp", "nick", "body")

# A decoded post, still carrying the identity of its record.
POST_COLUMNS = ["topic", "partition", "offset", "id", "timestamp", "nick", "body", "event_time"]

LABELLED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("nick", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("sentiment", T.StringType()),
    ]
)

# The three counters of a tally, in their fixed order.
TALLY_COLUMNS = ["negative", "positive", "neutral"]

# A window of the window table is identified by these columns; a null key is a value.
WINDOW_KEY = ["dimension", "key", "window_start"]

WINDOW_COLUMNS = ["dimension", "key", "window_start", "window_end"] + TALLY_COLUMNS

WINDOW_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("negative", T.LongType()),
        T.StructField("positive", T.LongType()),
        T.StructField("neutral", T.LongType()),
    ]
)

# Dimensions of the window table.
ALL, USER, HASHTAG = "all", "user", "hashtag"
DIMENSIONS = (ALL, USER, HASHTAG)

"""Sentiment tallies: overall, per author, per hashtag, and per 10-second window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.functions.hashtags import first_hashtag
from moodgauge.functions.polarity import tally_aggs
from moodgauge.functions.timing import WINDOW_SECONDS, shift_seconds, window_start
from moodgauge.operators.keying import key_by_dimensions
from moodgauge.schemas import TALLY_COLUMNS, WINDOW_COLUMNS


def tumbling_window(posts: DataFrame, time_col: str = "event_time", seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned window [start, start + size) holding each post."""
    return posts.withColumn("window_start", window_start(F.col(time_col), seconds)).withColumn(
        "window_end", shift_seconds(F.col("window_start"), seconds)
    )


def sentiment_tally(posts: DataFrame, sentiment: str = "sentiment") -> DataFrame:
    """One row counting every post by polarity class; no rows give zeros."""
    return posts.agg(*tally_aggs(F.col(sentiment)))


def windowed_tally(posts: DataFrame, keys: list, sentiment: str = "sentiment", seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Tally per ``keys`` and 10-second window; one row per group with at least one post.

    Grouping on the window start spreads even a single hot key over as many
    groups as it has windows, and the counts combine map-side first.
    """
    windowed = tumbling_window(posts, seconds=seconds)
    return windowed.groupBy(*keys, "window_start", "window_end").agg(*tally_aggs(F.col(sentiment)))


def windowed_overall(posts: DataFrame) -> DataFrame:
    """Tally of all posts, authorless ones included, per window."""
    return windowed_tally(posts, [])


def windowed_by_user(posts: DataFrame) -> DataFrame:
    """Tally per exact nick per window; posts without a nick are left out."""
    return windowed_tally(posts.where(F.col("nick").isNotNull()), ["nick"])


def windowed_by_hashtag(posts: DataFrame) -> DataFrame:
    """Tally per first hashtag per window; untagged posts form the NULL tag's group."""
    return windowed_tally(posts.withColumn("tag", first_hashtag(F.col("body"))), ["tag"])


def window_table(posts: DataFrame, with_hashtag: bool = True) -> DataFrame:
    """The window table for all dimensions from labelled posts, one row per (dimension, key, window).

    Posts are fanned out to their groupings in one generator and aggregated
    in one shuffle, keyed on (dimension, key, window_start).
    """
    keyed = key_by_dimensions(posts.select("nick", "body", "event_time", "sentiment"), with_hashtag=with_hashtag)
    return windowed_tally(keyed, ["dimension", "key"]).select(*WINDOW_COLUMNS)


__all__ = [
    "TALLY_COLUMNS",
    "sentiment_tally",
    "tumbling_window",
    "window_table",
    "windowed_by_hashtag",
    "windowed_by_user",
    "windowed_overall",
    "windowed_tally",
]

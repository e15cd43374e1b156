"""Daily tallies per key, kept up to date from window revisions, and the ranking of hashtags by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.functions.polarity import sum_tallies
from moodgauge.operators.interval_table import refresh
from moodgauge.schemas import HASHTAG, TALLY_COLUMNS
from moodgauge.sources.records import utc_date

DAY_KEY = ["dimension", "key", "day"]


def day_tallies(windows: DataFrame) -> DataFrame:
    """One row per (dimension, key, UTC day): counters summed over the day's windows, and how many there are."""
    return windows.groupBy("dimension", "key", utc_date(F.col("window_start")).alias("day")).agg(
        *sum_tallies(), F.count(F.lit(1)).alias("windows")
    )


def refresh_days(days: DataFrame, windows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The day table after new revisions: each day that they touch is summed anew from ``windows``.

    ``windows`` holds each window's latest revision, the new ones included, so
    doing this again, also after a stop half-way, changes nothing.
    """
    return refresh(days, windows, new_rows, day_tallies, utc_date(F.col("window_start")), F.col("day"))


def top_hashtags_by_day(windows: DataFrame, most: int = 10) -> DataFrame:
    """Each day's most posted hashtags with their counters and their posts of the calendar day before.

    Tags with equal posts share a rank, and a tie at the edge keeps them all.
    Spark cuts each task's tags to the best ranks before it shuffles them.
    """
    tagged = windows.where((F.col("dimension") == HASHTAG) & F.col("key").isNotNull())
    days = day_tallies(tagged).withColumn("posts", F.col("negative") + F.col("positive") + F.col("neutral"))
    rank = F.rank().over(Window.partitionBy("day").orderBy(F.desc("posts")))
    ranked = days.withColumn("rank", rank).where(F.col("rank") <= most).alias("r")
    before = days.select(F.date_add("day", 1).alias("next_day"), F.col("key").alias("tag"), F.col("posts").alias("before"))
    matched = ranked.join(before, (F.col("r.day") == F.col("next_day")) & (F.col("r.key") == F.col("tag")), "left")
    return matched.select(
        "r.day",
        F.col("rank").cast("bigint").alias("rank"),
        F.col("r.key").alias("tag"),
        "r.posts",
        *[f"r.{c}" for c in TALLY_COLUMNS],
        F.coalesce("before", F.lit(0)).cast("bigint").alias("posts_before"),
    )

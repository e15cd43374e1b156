"""How many different authors posted in a range, from stored summaries that can be merged.

Authors can't be added up: one who posts in two hours is one author.  Each
summary is a HyperLogLog sketch, which has a fixed greatest size and merges with
others into the sketch of their union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.functions.hashtags import first_hashtag
from moodgauge.functions.timing import DAY, MICROS, MONTH, WINDOW_SECONDS, YEAR, shift_seconds, trailing_start, window_start
from moodgauge.schemas import ALL, HASHTAG

#: Log2 of a sketch's registers: a standard error of about 1 %, and nearly exact counts below a thousand.
REGISTERS = 13
HOUR_SECONDS = 3_600


def sketch_authors(posts: DataFrame) -> DataFrame:
    """Sketches of the authors overall and under each first hashtag, for every hour and every 10-second window.

    Posts without an author are left out.  Repeated rows change nothing.
    """
    groups = F.array(
        F.struct(F.lit(ALL).alias("dimension"), F.lit(None).cast("string").alias("key")),
        F.struct(F.lit(HASHTAG).alias("dimension"), first_hashtag(F.col("body")).alias("key")),
    )
    spans = [
        F.struct(F.lit(s).alias("seconds"), window_start(F.col("event_time"), s).alias("start")) for s in (HOUR_SECONDS, WINDOW_SECONDS)
    ]
    keyed = posts.where(F.col("nick").isNotNull()).select("nick", "event_time", F.inline(groups))
    spread = keyed.select("dimension", "key", "nick", F.inline(F.array(*spans)))
    return spread.groupBy("dimension", "key", "seconds", "start").agg(F.hll_sketch_agg("nick", REGISTERS).alias("authors"))


def count_authors(sketches: DataFrame, as_of: Column) -> DataFrame:
    """Different authors per key in the trailing day, month and year up to ``as_of``, from the sketches alone.

    Whole hours are taken from the hourly sketches, the broken hours at both ends
    from those of their windows.  Keys without an author in the year have no row.
    """
    start, seconds = F.col("start"), F.col("seconds")
    hour = window_start(start, HOUR_SECONDS)
    last_window = shift_seconds(hour, HOUR_SECONDS - WINDOW_SECONDS)

    def estimate(days: int) -> Column:
        low = trailing_start(as_of, days)
        whole = (hour >= low) & (last_window <= as_of)
        counted = F.when(seconds == HOUR_SECONDS, whole).otherwise(~whole & start.between(low, as_of))
        merged = F.hll_union_agg(F.when(counted, F.col("authors")))
        return F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("long")

    near = sketches.where(start.between(shift_seconds(trailing_start(as_of, YEAR), -HOUR_SECONDS), as_of))
    names = {"day_authors": DAY, "month_authors": MONTH, "year_authors": YEAR}
    counts = near.groupBy("dimension", "key").agg(*[estimate(days).alias(name) for name, days in names.items()])
    return counts.where(F.col("year_authors") > 0)

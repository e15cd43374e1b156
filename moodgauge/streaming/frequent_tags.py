"""The most frequent hashtags of a stream, counted in memory that doesn't grow with their number.

Each task keeps COUNTERS counters at most (the Misra-Gries summary): when there
are more, the largest count that finds no room is taken from all of them, and
those at zero go.  Summaries merge in the same way.  Whatever the order, no count
is too low by more than the posts taken off in all, divided by COUNTERS + 1.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodgauge.functions.hashtags import first_hashtag
from moodgauge.streaming.joint_tables import JointTables, stream_id

#: Counters of a summary; counts are too low by less than a thousandth of all tagged posts.
COUNTERS = 1_000
SUMMARIES = "summaries"


def cut(counts: Counter, counters: int) -> Counter:
    """The summary with at most ``counters`` counts."""
    if len(counts) <= counters:
        return counts
    taken = sorted(counts.values(), reverse=True)[counters]
    return Counter({tag: count - taken for tag, count in counts.items() if count > taken})


def summarise(tags: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One summary for each task of the non-null column ``tag``: ``tag`` and ``count``, and a row with no tag for their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = Counter(), 0
        for batch in batches:
            for at in range(0, len(batch), counters):
                counts.update(batch.slice(at, counters)["tag"].to_pylist())
                if len(counts) > 4 * counters:
                    counts = cut(counts, counters)
            total += len(batch)
        counts = cut(counts, counters)
        yield pa.RecordBatch.from_pydict({"tag": [*counts, None], "count": pa.array([*counts.values(), total], pa.int64())})

    return tags.mapInArrow(count, "tag string, count long")


def _over_all(value: Column) -> Column:
    """An aggregate over all rows of a summary, which are few."""
    return value.over(Window.partitionBy())


def merge(summaries: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One summary from several."""
    summed = summaries.groupBy("tag").agg(F.sum("count").alias("count"))
    tagged = summed.where(F.col("tag").isNotNull())
    # Of a summary with a count too many, the smallest is what all lose.
    top = tagged.orderBy(F.desc("count"), "tag").limit(counters + 1)
    taken = F.when(_over_all(F.count("*")) > counters, _over_all(F.min("count"))).otherwise(0)
    left = top.withColumn("count", F.col("count") - taken).where(F.col("count") > 0)
    return left.unionByName(summed.where(F.col("tag").isNull()))


def frequent_tags(summary: DataFrame, percent: float = 1, counters: int = COUNTERS) -> DataFrame:
    """Tags that may make up ``percent`` % of the tagged posts or more, with bounds of their number."""
    total = F.coalesce(_over_all(F.max(F.when(F.col("tag").isNull(), F.col("count")))), F.lit(0))
    counted = F.coalesce(_over_all(F.sum(F.when(F.col("tag").isNotNull(), F.col("count")))), F.lit(0))
    missed = F.floor((total - counted) / F.lit(counters + 1)).cast("long")
    bounds = summary.select("tag", F.col("count").alias("at_least"), (F.col("count") + missed).alias("at_most"), total.alias("n"))
    frequent = F.col("tag").isNotNull() & (100 * F.col("at_most") >= F.lit(percent) * F.col("n"))
    return bounds.where(frequent).select("tag", "at_least", "at_most")


def follow_tags(spark: SparkSession, posts: DataFrame, root: str, checkpoint: str, counters: int = COUNTERS):
    """Keep the summary of a stream of posts at ``root``, a new one for each batch; returns the finished query."""
    tables = JointTables(spark, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        tags = batch.select(first_hashtag(F.col("body")).alias("tag")).where(F.col("tag").isNotNull())
        summaries = summarise(tags, counters)
        if tables.last_commit():
            summaries = summaries.unionByName(read_summary(spark, root))
        merged = merge(summaries, counters).withColumn("part", F.lit(0))
        tables.commit(stream_id(spark, checkpoint), batch_id, {SUMMARIES: merged})

    query = posts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """The summary after the last batch."""
    tables = JointTables(spark, root)
    return tables.read(SUMMARIES).where(F.col("number") == tables.last_commit()).select("tag", "count")

"""Streaming ingest: landed records into posts, rejects and, if wanted, window tallies.

Each micro-batch is de-duplicated against itself and against the records that
earlier batches wrote (an anti-join over the offset blocks that the batch
touches), validated once, and split: valid posts to the table ``tweets``, rejects
with their reason to ``quarantine``.  With a labeller the posts are also counted
into ``windows``, as running totals on top of the stored ones.  One commit covers
all tables, so a stop, restart or retry neither loses nor repeats a record.

All that the job needs to know lies in the tables.  If the checkpoint is lost, a
new one on the same tables reads everything again and adds only what is missing.

With a grace period, posts that arrive after their window has closed go to the table
``late`` with their lateness instead of into a window.  What a partition has seen so
far, its clock, is kept in ``clocks`` by the same commit.

``on_error="fail"`` stops the job at the first batch holding a rejected
record, before anything of that batch is written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.functions.polarity import sum_tallies
from moodgauge.functions.timing import shift_seconds
from moodgauge.operators.tallies import tumbling_window, window_table
from moodgauge.operators.window_table import latest_window_tallies
from moodgauge.schemas import RECORD_KEY, WINDOW_COLUMNS, WINDOW_KEY
from moodgauge.sources.offsets import with_partition_clock
from moodgauge.sources.records import decode_valid, distinct_records, rejects, utc_month, with_validation
from moodgauge.streaming.joint_tables import JointTables, stream_id
from moodgauge.streaming.record_stream import with_offset_block

TWEETS, QUARANTINE, WINDOWS, LATE, CLOCKS = "tweets", "quarantine", "windows", "late", "clocks"


class RejectedRecord(RuntimeError):
    """Raised in strict mode when a batch holds a record that fails validation."""


def _values(df: DataFrame) -> str:
    """The few distinct values of a partition column, as a pattern of its folders."""
    values = sorted(str(r[0]) for r in df.distinct().collect())
    return f"{df.columns[0]}={{{','.join(values) or 'none'}}}"


def unseen_records(tables: JointTables, batch: DataFrame) -> DataFrame:
    """The batch's distinct records that are in none of the tables yet, with their offset block."""
    new = with_offset_block(distinct_records(batch))
    folders = _values(with_offset_block(batch.select("offset")).select("offset_block"))
    for name in (TWEETS, QUARANTINE):
        seen = tables.read(name, folders=folders)
        if seen is not None:
            # Joined on the key that the records are de-duplicated by, so that they needn't be shuffled again.
            new = new.join(seen.select(*RECORD_KEY), RECORD_KEY, "left_anti")
    return new


def running_totals(tables: JointTables, labelled: DataFrame) -> DataFrame:
    """New totals of the windows in which the labelled posts count, on top of the stored ones."""
    month = utc_month(F.col("window_start")).alias("window_month")
    counted = window_table(labelled).select(*WINDOW_COLUMNS, month)
    # A month begins with a window, so each post's own month is its window's.
    stored = tables.read(WINDOWS, folders=_values(labelled.select(utc_month(F.col("event_time")).alias("window_month"))))
    if stored is None:
        return counted
    latest = latest_window_tallies(stored.withColumnRenamed("number", "batch_id"))
    before = latest.select(*WINDOW_COLUMNS, month, F.lit(False).alias("changed"))
    both = counted.withColumn("changed", F.lit(True)).unionByName(before)
    totals = both.groupBy(*WINDOW_KEY, "window_end", "window_month").agg(*sum_tallies(), F.max("changed").alias("changed"))
    return totals.where("changed").select(*counted.columns)


def clocked_records(tables: JointTables, new: DataFrame) -> DataFrame:
    """New records with the newest time that their partition saw before them, in this batch or an earlier one."""
    clocked = with_partition_clock(new)
    seen = tables.read(CLOCKS)
    if seen is None:
        return clocked
    before = seen.groupBy("topic", "partition").agg(F.max("newest").alias("_newest"))
    joined = clocked.join(F.broadcast(before), ["topic", "partition"], "left")
    return joined.withColumn("clock", F.greatest("clock", "_newest")).select(*clocked.columns)


def late_posts(posts: DataFrame, grace_seconds: int) -> tuple[DataFrame, DataFrame]:
    """Posts whose window was still open when they arrived, and the others with their window and lateness."""
    windowed = tumbling_window(posts)
    closed = F.coalesce(F.col("window_end") <= shift_seconds(F.col("clock"), -grace_seconds), F.lit(False))
    lateness = (F.unix_micros("clock") - F.unix_micros("event_time")).alias("lateness_us")
    late = windowed.where(closed).select(*RECORD_KEY, "event_time", "window_start", lateness)
    return windowed.where(~closed).select(*posts.columns), with_offset_block(late)


def ingest_writer(
    spark: SparkSession,
    root: str,
    stream: str | Callable[[], str],
    on_error: str = "quarantine",
    labeller: Callable[[DataFrame], DataFrame] | None = None,
    grace_seconds: int | None = None,
):
    """A ``foreachBatch`` function that commits each batch to the tables at ``root``.

    ``stream`` is the id of the stream (see ``joint_tables.stream_id``), or gives it when a batch arrives.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    tables = JointTables(spark, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        source = stream if isinstance(stream, str) else stream()
        if tables.holds(source, batch_id) or batch.isEmpty():
            return
        new = unseen_records(tables, batch)
        clock = [] if grace_seconds is None else ["clock"]
        # Not persisted: Spark drops a persisted result as soon as a table that it was worked out from is written to.
        validated = with_validation(clocked_records(tables, new) if clock else new).localCheckpoint()
        if on_error == "fail":
            bad = validated.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "reason").limit(1).collect()
            if bad:
                r = bad[0]
                raise RejectedRecord(
                    f"record {r['topic']}/{r['partition']}/{r['offset']} rejected: {r['reason']} (batch {batch_id})"
                )
        posts = decode_valid(validated, *clock)
        rows = {TWEETS: with_offset_block(posts.drop("clock")), QUARANTINE: with_offset_block(rejects(validated))}
        if clock:
            posts, rows[LATE] = late_posts(posts, grace_seconds)
            rows[CLOCKS] = validated.groupBy("partition", "topic").agg(F.max("timestamp").alias("newest")).select(
                "partition", "newest", "topic"
            )
        if labeller is not None:
            rows[WINDOWS] = running_totals(tables, labeller(posts))
        tables.commit(source, batch_id, rows)

    return write


def run_ingest(
    spark: SparkSession,
    records: DataFrame,
    root: str,
    checkpoint: str,
    on_error: str = "quarantine",
    labeller: Callable[[DataFrame], DataFrame] | None = None,
    grace_seconds: int | None = None,
):
    """Run the ingest stream to completion over what is available now; returns the finished query."""
    writer = ingest_writer(spark, root, lambda: stream_id(spark, checkpoint), on_error, labeller, grace_seconds)
    query = records.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _rows(spark: SparkSession, root: str, name: str, until: int | None, schema: str) -> DataFrame:
    rows = JointTables(spark, root).read(name, until)
    empty = spark.createDataFrame([], schema)
    return empty if rows is None else rows.select(*empty.columns)


def read_tweets(spark: SparkSession, root: str, until: int | None = None) -> DataFrame:
    """The posts, now or after the commit ``until``."""
    fields = "id string, timestamp string, nick string, body string, event_time timestamp"
    return _rows(spark, root, TWEETS, until, f"topic string, partition int, offset long, {fields}")


def read_quarantine(spark: SparkSession, root: str, until: int | None = None) -> DataFrame:
    """The rejects with their reasons, now or after the commit ``until``."""
    fields = "value binary, event_time timestamp, reason string"
    return _rows(spark, root, QUARANTINE, until, f"topic string, partition int, offset long, {fields}")


def read_windows(spark: SparkSession, root: str, until: int | None = None) -> DataFrame:
    """The window table at each window's latest revision, now or after the commit ``until``."""
    fields = "window_start timestamp, window_end timestamp, negative long, positive long, neutral long, number long"
    updates = _rows(spark, root, WINDOWS, until, f"dimension string, key string, {fields}")
    return latest_window_tallies(updates.withColumnRenamed("number", "batch_id")).select(*WINDOW_COLUMNS)


def read_late_posts(spark: SparkSession, root: str, until: int | None = None) -> DataFrame:
    """Posts that arrived after their window had closed, with how far the partition's clock was past them."""
    fields = "event_time timestamp, window_start timestamp, lateness_us long"
    return _rows(spark, root, LATE, until, f"topic string, partition int, offset long, {fields}")

"""Record positions: consumer commits, lag, restart positions and late arrivals.

Within a topic partition, offset order is arrival order.  These functions
work per (topic, partition), but never sort a whole partition in one task:
offsets are cut into fixed blocks, and per-partition work runs over one
small row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.functions.timing import MICROS
from moodgauge.schemas import RECORD_KEY

# Offsets per block when a partition's history is split for ordered scans.
OFFSET_BLOCK = 1 << 20

# Grace period of the window job: records later than this behind their
# partition's newest record time are the ones its watermark may drop.
GRACE_SECONDS = 86_390


def latest_commits(offsets: DataFrame) -> DataFrame:
    """Each (group_id, topic, partition)'s latest commit: the offset of its row with the greatest committed_at.

    Repeated rows are copies, so ties between them do not matter.
    """
    return offsets.groupBy("group_id", "topic", "partition").agg(
        F.max_by("offset", "committed_at").alias("committed_offset")
    )


def partition_bounds(records: DataFrame) -> DataFrame:
    """Smallest and largest landed offset of each (topic, partition); combines map-side to one row per partition."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )


def consumer_lag(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """How far each group's latest commit trails the end of its partition.

    end_offset is the largest landed offset plus one (NULL when nothing
    landed); lag is end_offset - committed_offset, negative when the commit
    points past the landed data.
    """
    ends = partition_bounds(records).select(
        "topic", "partition", (F.col("last_offset") + 1).alias("end_offset")
    )
    return (
        latest_commits(offsets)
        .join(ends, ["topic", "partition"], "left")
        .select(
            "group_id",
            "topic",
            "partition",
            "committed_offset",
            "end_offset",
            (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
        )
    )


def resume_positions(records: DataFrame, offsets: DataFrame, group_id: str) -> DataFrame:
    """Per partition, the offset a restart of ``group_id`` resumes from.

    A partition without a commit, or whose commit lies below its first landed
    offset or beyond its last plus one, resets to the latest position and
    resumes nowhere, so it has no row here.
    """
    commits = latest_commits(offsets.where(F.col("group_id") == group_id))
    return (
        partition_bounds(records)
        .join(commits, ["topic", "partition"], "inner")
        .where(F.col("committed_offset").between(F.col("first_offset"), F.col("last_offset") + 1))
        .select("topic", "partition", F.col("committed_offset").alias("start_offset"))
    )


def resume_from_committed_offsets(records: DataFrame, offsets: DataFrame, group_id: str) -> DataFrame:
    """Records a restart of ``group_id`` would read: each distinct record at or after its partition's commit.

    The positions are broadcast: there is one row per topic partition, however
    many records there are, so a hot partition's records stay where they are.
    """
    starts = resume_positions(records, offsets, group_id)
    return (
        records.join(F.broadcast(starts), ["topic", "partition"], "inner")
        .where(F.col("offset") >= F.col("start_offset"))
        .select("topic", "partition", "offset", "timestamp")
        .dropDuplicates(RECORD_KEY)
    )


def with_partition_clock(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``clock``: the newest time among the records of the same (topic, partition) with a smaller offset.

    The running maximum is computed in two levels: within each block of offsets
    (a window over one block), and across blocks (a window over one row per
    block).  Landed repeats share their offset, so they never count as earlier
    than each other.  A partition's first record has no clock.
    """
    recs = records.withColumn("_block", F.floor(F.col("offset") / F.lit(block)).cast("bigint"))
    in_block = Window.partitionBy("topic", "partition", "_block").orderBy("offset")
    recs = recs.withColumn("_in_block", F.max("timestamp").over(in_block.rangeBetween(Window.unboundedPreceding, -1)))
    block_max = recs.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_block_max"))
    across = Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prior_blocks = block_max.select("topic", "partition", "_block", F.max("_block_max").over(across).alias("_before"))
    joined = recs.join(prior_blocks, ["topic", "partition", "_block"], "left")
    return joined.select(*records.columns, F.greatest("_in_block", "_before").alias("clock"))


def late_records_by_partition(records: DataFrame, grace_seconds: int = GRACE_SECONDS, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records whose time is more than the grace period behind their partition's clock; the few late rows are de-duplicated last."""
    clocked = with_partition_clock(records.select("topic", "partition", "offset", "timestamp"), block)
    lateness = F.unix_micros("clock") - F.unix_micros("timestamp")
    late = clocked.select("topic", "partition", "offset", "timestamp", lateness.alias("lateness_us"))
    return late.where(F.col("lateness_us") > F.lit(grace_seconds * MICROS)).dropDuplicates(RECORD_KEY)

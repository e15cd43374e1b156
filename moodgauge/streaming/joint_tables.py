"""Tables that change together: one commit for each batch covers all of them.

Each batch writes its rows to the tables' folders under an attempt of its own.
They count once a single entry of the commit log names the attempt, so readers
see a batch in all tables or in none, whatever the moment of a stop, and can
read the tables as they stood after any commit.

An entry also names the batch by its stream (the id that Spark keeps in the
checkpoint) and the stream's batch number.  A retried batch is thus known, and a
stream with a new checkpoint, which numbers its batches from 0 again, goes on
behind the old one's commits.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.streaming.storage import COMMITS, new_attempt, read_if_exists


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the stream that a started query's checkpoint belongs to."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


class JointTables:
    """Tables in the folders ``root/<name>`` with one commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def log(self) -> DataFrame | None:
        """One small row for each commit: its number (from 1), stream, batch and attempt."""
        return read_if_exists(self.spark, f"{self.root}/{COMMITS}")

    def last_commit(self) -> int:
        log = self.log()
        return 0 if log is None else log.agg(F.max("number")).first()[0] or 0

    def holds(self, stream: str, batch: int) -> bool:
        log = self.log()
        return log is not None and not log.where((F.col("stream") == stream) & (F.col("batch") == batch)).isEmpty()

    def commit(self, stream: str, batch: int, rows: dict[str, DataFrame]) -> None:
        """Add each table's rows in one commit; each DataFrame's last column partitions its table.

        There is one writer at a time.  A batch that is committed already changes nothing.
        """
        if self.holds(stream, batch):
            return
        attempt, number = new_attempt(), self.last_commit() + 1
        for name, df in rows.items():
            partition = df.columns[-1]
            marked = df.hint("rebalance", partition).withColumn("attempt", F.lit(attempt))
            marked.write.mode("append").partitionBy(partition, "attempt").parquet(f"{self.root}/{name}")
        entry = {"number": F.lit(number).cast("long"), "stream": F.lit(stream), "batch": F.lit(batch).cast("long")}
        log = self.spark.range(0, 1, numPartitions=1).select(*[c.alias(n) for n, c in entry.items()], F.lit(attempt).alias("attempt"))
        log.write.mode("append").parquet(f"{self.root}/{COMMITS}")

    def read(self, name: str, until: int | None = None, folders: str | None = None) -> DataFrame | None:
        """A table's committed rows with their commit's ``number``, or None if it has no rows yet.

        ``until`` reads it as it stood after that commit.  ``folders`` names the
        partitions to list, as a pattern such as ``offset_block={1,2}``.
        """
        path = f"{self.root}/{name}"
        rows = read_if_exists(self.spark, f"{path}/{folders}" if folders else path, base_path=path if folders else None)
        log = self.log()
        if rows is None or log is None:
            return None
        commits = log.select("attempt", "number")
        if until is not None:
            commits = commits.where(F.col("number") <= until)
        return rows.join(commits, "attempt").drop("attempt")

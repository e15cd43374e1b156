"""The continuous report: reprint the horizon report after every trigger of the window stream.

The window stream's revisions arrive as a stream.  After each trigger the
batch's revisions are appended to the window table (partitioned by month),
the trailing year of the table is read at its latest revision per window,
and the day, month and year overall tallies and one author's day tally are
computed from one clock reading (the newest window start seen so far),
rendered as report lines, printed, and appended to a report table with the
trigger's batch id.  Each report reads one year of months, not the table's
whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.functions.polarity import format_tally
from moodgauge.functions.timing import YEAR, trailing_start
from moodgauge.operators.window_table import latest_window_tallies
from moodgauge.plans.trailing import horizon_report
from moodgauge.schemas import WINDOW_UPDATE_SCHEMA
from moodgauge.streaming.storage import commit_batch, read_committed, write_batch
from moodgauge.streaming.window_job import utc_month


def report_writer(spark: SparkSession, table_path: str, report_path: str, nick: str, echo: bool = True):
    def write(batch: DataFrame, batch_id: int) -> None:
        revisions = batch.select(*WINDOW_UPDATE_SCHEMA.fieldNames()).withColumnRenamed("batch_id", "source_batch")
        rows = revisions.withColumn("window_month", utc_month(F.col("window_start")))
        attempt = write_batch(
            rows.sortWithinPartitions("window_month", "window_start"), table_path, batch_id, partition_by=["window_month"]
        )
        commit_batch(spark, table_path, batch_id, attempt)
        # The clock reading: the newest window start seen so far, from the
        # previous reports and this batch (both small), never from the table.
        newest = [batch.agg(F.max(F.unix_micros("window_start"))).first()[0]]
        earlier = read_committed(spark, report_path)
        if earlier is not None:
            newest.append(earlier.agg(F.max(F.unix_micros("as_of"))).first()[0])
        known = [t for t in newest if t is not None]
        if not known:
            return
        as_of = F.timestamp_micros(F.lit(max(known)).cast("bigint"))
        year_ago = trailing_start(as_of, YEAR)
        stored = read_committed(spark, table_path).where(
            (F.col("window_month") >= utc_month(year_ago)) & (F.col("window_start") >= year_ago)
        )
        windows = latest_window_tallies(stored.drop("batch_id").withColumnRenamed("source_batch", "batch_id"))
        report = horizon_report(windows, nick, as_of).select(
            F.lit(batch_id).cast("bigint").alias("trigger"),
            as_of.alias("as_of"),
            "report",
            "negative",
            "positive",
            "neutral",
            format_tally(F.col("negative"), F.col("positive"), F.col("neutral")).alias("text"),
        )
        commit_batch(spark, report_path, batch_id, write_batch(report, report_path, batch_id))
        if echo:
            for row in read_committed(spark, report_path).where(F.col("trigger") == batch_id).orderBy("report").collect():
                print(f"[trigger {batch_id}] {row['report']}: {row['text']}")

    return write


def run_continuous_report(
    spark: SparkSession,
    source: str,
    table_path: str,
    report_path: str,
    checkpoint: str,
    nick: str,
    *,
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    echo: bool = True,
):
    """Stream window revisions from ``source`` and report after each trigger.

    Without ``processing_time`` the query processes what is available and
    returns when done; with it, the running query is returned.
    """
    reader = spark.readStream.schema(WINDOW_UPDATE_SCHEMA).format("parquet")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.load(source)
        .writeStream.foreachBatch(report_writer(spark, table_path, report_path, nick, echo))
        .option("checkpointLocation", checkpoint)
    )
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_reports(spark: SparkSession, report_path: str) -> DataFrame:
    return read_committed(spark, report_path).select("trigger", "report", "negative", "positive", "neutral", "text")

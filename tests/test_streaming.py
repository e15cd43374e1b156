import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from moodgauge.operators.tallies import window_table
from moodgauge.schemas import LABELLED_SCHEMA, RECORD_SCHEMA
from moodgauge.sources.records import decode_tweets, reject_bad_tweets
from moodgauge.streaming import ingest

T0 = dt.datetime(2024, 1, 31)


def post(i, seconds, nick="ann", sentiment="POSITIVE", body="#x"):
    return (str(i), None, nick, body, T0 + dt.timedelta(seconds=seconds), sentiment)


def land(spark, rows, folder, schema=LABELLED_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _records_in_files(spark, sf0001, folder, parts=3):
    recs = spark.read.schema(RECORD_SCHEMA).parquet(f"{sf0001}/tweet_records.parquet")
    # every file also carries a landed repeat of some records of the previous file
    total = recs.count()
    ordered = recs.withColumn("_n", F.row_number().over(Window.orderBy("partition", "offset")))
    bounds = [total * i // parts for i in range(parts + 1)]
    files = []
    for i in range(parts):
        lo, hi = bounds[i], bounds[i + 1]
        part = ordered.where((F.col("_n") > max(lo - 20, 0)) & (F.col("_n") <= hi)).drop("_n")
        files.append(part)
    return recs, files


def test_a_later_batch_is_worked_out_once_for_all_tables(spark, scratch):
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def counted(value):
        worked_out.add(1)
        return bytes(value)

    def everything_positive(posts):
        return posts.withColumn("sentiment", F.lit("POSITIVE"))

    write = ingest.ingest_writer(spark, f"{scratch}/tables", "stream", labeller=everything_positive)
    for batch in range(3):
        rows = [(None, b'{"id":"1","body":"fine"}', "posts", 0, 10 * batch + i, T0, 0) for i in range(10)]
        write(spark.createDataFrame(rows, RECORD_SCHEMA).withColumn("value", counted("value")), batch)
        assert worked_out.value == 10 * (batch + 1)


def test_continuous_report_after_each_trigger(spark, scratch):
    from moodgauge.schemas import WINDOW_UPDATE_SCHEMA
    from moodgauge.streaming import report

    source = f"{scratch}/in"

    def rev(batch, dim, key, seconds, counts):
        start = T0 + dt.timedelta(seconds=seconds)
        return (batch, dim, key, start, start + dt.timedelta(seconds=10), *counts)

    steps = [
        [rev(1, "all", None, 0, (1, 0, 0)), rev(1, "user", "ann", 0, (1, 0, 0))],
        [rev(2, "all", None, 0, (1, 2, 0)), rev(2, "all", None, 40 * 86400, (0, 0, 1))],
    ]
    for i, rows in enumerate(steps):
        land(spark, rows, source, WINDOW_UPDATE_SCHEMA)
        report.run_continuous_report(spark, source, f"{scratch}/w", f"{scratch}/r", f"{scratch}/ck", "ann", echo=False)
    got = {(r["trigger"], r["report"]): r["text"] for r in report.read_reports(spark, f"{scratch}/r").collect()}
    triggers = sorted({t for t, _ in got})
    assert len(triggers) == 2
    first, second = triggers
    assert got[(first, "all_day")] == "Negative = 1 Positive = 0 Neutral = 0"
    assert got[(first, "user_day")] == "Negative = 1 Positive = 0 Neutral = 0"
    # the clock moved 40 days: the day and month no longer reach window 0, the year does
    assert got[(second, "all_day")] == "Negative = 0 Positive = 0 Neutral = 1"
    assert got[(second, "all_month")] == "Negative = 0 Positive = 0 Neutral = 1"
    assert got[(second, "all_year")] == "Negative = 1 Positive = 2 Neutral = 1"
    assert got[(second, "user_day")] == "Negative = 0 Positive = 0 Neutral = 0"

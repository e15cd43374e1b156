"""Mergeable summaries against exact counts: frequent hashtags of a stream, and distinct authors."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from moodgauge.operators.author_sketches import count_authors, sketch_authors
from moodgauge.schemas import LABELLED_SCHEMA
from moodgauge.streaming import frequent_tags

T0 = dt.datetime(2024, 1, 31)


def post(i, body, nick="ann", seconds=0):
    return (str(i), None, nick, body, T0 + dt.timedelta(seconds=seconds), "NEUTRAL")


def test_frequent_tags_are_bounded_over_batches_and_restarts(spark, scratch):
    draw = random.Random(4)
    counters, true = 20, Counter()
    for batch in range(3):
        tags = [draw.choice(["sun", "sun", "rain", f"rare{draw.randrange(2_000)}", None]) for _ in range(1_500)]
        true.update(tag for tag in tags if tag)
        rows = [post(i, f"#{tag} x" if tag else "x") for i, tag in enumerate(tags)]
        spark.createDataFrame(rows, LABELLED_SCHEMA).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(LABELLED_SCHEMA).parquet(f"{scratch}/in")
        frequent_tags.follow_tags(spark, stream, f"{scratch}/tables", f"{scratch}/checkpoint", counters)
    summary = frequent_tags.read_summary(spark, f"{scratch}/tables")
    total = sum(true.values())
    assert summary.count() <= counters + 1
    assert summary.where("tag IS NULL").first()["count"] == total
    found = {r["tag"]: (r["at_least"], r["at_most"]) for r in frequent_tags.frequent_tags(summary, 15, counters).collect()}
    assert {"sun", "rain"} <= set(found)
    for tag, (low, high) in found.items():
        assert low <= true[tag] <= high
        assert high - low <= total / (counters + 1)


def test_a_stream_without_tags_has_no_frequent_ones(spark, scratch):
    spark.createDataFrame([post(1, "x"), post(2, None)], LABELLED_SCHEMA).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(LABELLED_SCHEMA).parquet(f"{scratch}/in")
    frequent_tags.follow_tags(spark, stream, f"{scratch}/tables", f"{scratch}/checkpoint")
    assert frequent_tags.frequent_tags(frequent_tags.read_summary(spark, f"{scratch}/tables")).count() == 0


def test_distinct_authors_count_each_window_by_its_start(spark):
    day = 86_400
    rows = [
        post(1, "#a", "ann", 0),
        post(2, "#a", "ann", 5),
        post(3, "#a", "bob", -day),  # the first window in range
        post(4, "#a", "cat", -day - 1),  # one window earlier
        post(5, "no tag", "dan", -3 * day),
        post(6, "#old", "eve", -366 * day),
        post(7, "#a", None, 0),
        post(8, "#b", "fay", 11),  # after the clock reading
    ]
    sketches = sketch_authors(spark.createDataFrame(rows, LABELLED_SCHEMA))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in count_authors(sketches, F.lit(T0)).collect()}
    assert found == {("all", None): (2, 4, 4), ("hashtag", "a"): (2, 3, 3), ("hashtag", None): (0, 1, 1)}

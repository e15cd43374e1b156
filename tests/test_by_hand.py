"""Results worked out by hand on a few made-up posts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodgauge import jobs
from moodgauge.operators import day_table, keying, tallies
from moodgauge.operators.window_table import upsert_windows
from moodgauge.schemas import RECORD_SCHEMA


def at(second, day=1):
    return dt.datetime(2024, 5, day, 12, 0, second, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def posts(spark):
    rows = [
        ("1", "ann", "fine #sun", at(1), "POSITIVE"),
        ("2", "ann", "grim #sun", at(9), "VERY_NEGATIVE"),
        ("3", "Ann", "so so", at(9), "NEUTRAL"),
        ("4", None, "#rain again", at(10), "NEGATIVE"),
        ("5", "ann", None, at(11), "odd label"),
    ]
    return spark.createDataFrame(rows, "id string, nick string, body string, event_time timestamp, sentiment string")


def counted(windows):
    rows = windows.select("key", F.second("window_start").alias("s"), "negative", "positive", "neutral").collect()
    return {(r["key"], r["s"]): tuple(r)[2:] for r in rows}


def test_keys(posts):
    assert {r["id"]: r["key"] for r in keying.key_by_user(posts).collect()} == {"1": "ann", "2": "ann", "3": "Ann", "5": "ann"}
    by_tag = {r["id"]: r["key"] for r in keying.key_by_hashtag(posts).collect()}
    assert by_tag == {"1": "sun", "2": "sun", "3": None, "4": "rain", "5": None}


def test_tallies(posts):
    assert tuple(tallies.sentiment_tally(posts).first()) == (2, 1, 2)
    assert counted(tallies.windowed_by_user(posts).withColumnRenamed("nick", "key")) == {
        ("ann", 0): (1, 1, 0), ("Ann", 0): (0, 0, 1), ("ann", 10): (0, 0, 1),
    }
    assert counted(tallies.windowed_by_hashtag(posts).withColumnRenamed("tag", "key")) == {
        ("sun", 0): (1, 1, 0), (None, 0): (0, 0, 1), ("rain", 10): (1, 0, 0), (None, 10): (0, 0, 1),
    }


def test_jobs_over_tables_made_by_hand(spark, posts, scratch):
    lexicon = spark.createDataFrame([("fine", 1, "word"), ("grim", -1, "word")], "term string, weight int, kind string")
    lexicon.write.parquet(f"{scratch}/lexicon.parquet")
    posts.write.parquet(f"{scratch}/labelled_tweets.parquet")
    bodies = [(0, at(20, 1), "fine"), (1, at(29, 1), "grim"), (2, at(30, 1), "so so"), (3, at(30, 2), "fine fine"), (4, at(31, 2), None)]
    records = [
        (None, None if body is None else f'{{"body":"{body}"}}'.encode(), "posts", 0, offset, time, 0) for offset, time, body in bodies
    ]
    spark.createDataFrame(records, RECORD_SCHEMA).write.parquet(f"{scratch}/tweet_records.parquet")
    # The newest record, itself rejected, is at 12:00:31; only windows from 12:00:31 the day before are in range.
    assert tuple(jobs.records_last_day(spark, scratch).first()) == (0, 1, 0)
    agreement = {(r[0], r[1]): r[2] for r in jobs.scorer_agreement(spark, scratch).collect()}
    assert agreement == {("positive", "positive"): 1, ("negative", "negative"): 1, ("neutral", "neutral"): 2, ("negative", "neutral"): 1}


def test_day_table_takes_late_revisions_once(spark):
    columns = "dimension string, key string, window_start timestamp, window_end timestamp, negative long, positive long, neutral long, batch_id long"
    old = spark.createDataFrame([("hashtag", "sun", at(0), at(10), 1, 0, 0, 1), ("hashtag", "sun", at(10), at(20), 0, 2, 0, 1)], columns)
    late = spark.createDataFrame([("hashtag", "sun", at(0), at(10), 1, 3, 0, 2), ("hashtag", "sun", at(0, 2), at(10, 2), 0, 0, 5, 2)], columns)
    days = day_table.day_tallies(old)
    windows = upsert_windows(old, late)
    once = day_table.refresh_days(days, windows, late)
    for after in (once, day_table.refresh_days(once, windows, late)):
        rows = {r["day"].day: (r["negative"], r["positive"], r["neutral"], r["windows"]) for r in after.collect()}
        assert rows == {1: (1, 5, 0, 2), 2: (0, 0, 5, 1)}

"""Nested interval tallies: updates that stop half-way, and ranges answered from few rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from moodgauge import jobs
from moodgauge.operators import day_table, interval_table
from moodgauge.operators.window_table import latest_window_tallies
from moodgauge.plans.trailing import last_year
from moodgauge.schemas import WINDOW_UPDATE_SCHEMA
from moodgauge.streaming.storage import read_version, write_version

T0 = dt.datetime(2024, 1, 31)


def revision(batch, hours, positive, key="ann"):
    start = T0 + dt.timedelta(hours=hours)
    return (batch, "user", key, start, start + dt.timedelta(seconds=10), 0, positive, 0)


@pytest.mark.parametrize(
    "build, update, expected",
    [
        (day_table.day_tallies, day_table.refresh_days, [5, 2]),
        (interval_table.interval_tallies, interval_table.refresh_intervals, [5, 2, 5, 2, 7]),
    ],
)
def test_an_update_that_stopped_half_way_can_be_repeated(spark, scratch, build, update, expected):
    windows, sums = f"{scratch}/windows", f"{scratch}/sums"
    old = spark.createDataFrame([revision(1, 0, 1), revision(1, 30, 2)], WINDOW_UPDATE_SCHEMA)
    write_version(spark, windows, latest_window_tallies(old))
    write_version(spark, sums, build(read_version(spark, windows)))
    late = spark.createDataFrame([revision(2, 0, 5)], WINDOW_UPDATE_SCHEMA)

    def stops(*tables):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        jobs.apply_revisions(spark, windows, sums, late, stops)
    for _ in range(2):
        jobs.apply_revisions(spark, windows, sums, late, update)
        assert sorted(r["positive"] for r in read_version(spark, sums).collect()) == sorted(expected)


def test_cover_is_gapless_and_short():
    draw = random.Random(2)
    for _ in range(300):
        start = draw.randrange(10**6)
        end = start + draw.choice([0, 1, 23, 25, 800, 8_760])
        runs = sorted(interval_table.cover(start, end), key=lambda run: run[1])
        hours = [hour for length, a, b in runs for hour in range(a, b)]
        assert hours == list(range(start, end))
        assert all(a % length == b % length == 0 for length, a, b in runs)
        assert sum((b - a) // length for length, a, b in runs) <= 120


def test_a_year_from_intervals_equals_the_year_from_windows(spark, sf0001):
    windows = latest_window_tallies(spark.read.parquet(f"{sf0001}/window_updates.parquet")).cache()
    intervals = interval_table.interval_tallies(windows)
    newest = windows.agg(F.max(F.unix_micros("window_start"))).first()[0]
    year = 365 * 86_400 * 1_000_000
    expected = last_year(windows).first()
    assert interval_table.range_tally(intervals, windows, "all", None, newest - year, newest).first() == expected
    assert sum(expected) > 0
    # A range within one hour is read from the windows alone.
    newest = windows.where("dimension = 'all'").agg(F.max(F.unix_micros("window_start"))).first()[0]
    last = windows.where((F.col("dimension") == "all") & (F.unix_micros("window_start") == newest))
    within = interval_table.range_tally(intervals, windows, "all", None, newest, newest).first()
    assert within == last.select("negative", "positive", "neutral").first()

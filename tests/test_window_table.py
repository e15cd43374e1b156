import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodgauge.operators import window_table as wt
from moodgauge.schemas import WINDOW_UPDATE_SCHEMA

T0 = dt.datetime(2024, 1, 31)


def ts(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def rev(batch, dim, key, start, counts, end=None):
    return (batch, dim, key, ts(start), ts(start + 10 if end is None else end), *counts)


@pytest.fixture()
def updates(spark):
    rows = [
        rev(1, "all", None, 0, (1, 0, 0)),
        rev(2, "all", None, 0, (1, 1, 0)),
        rev(2, "all", None, 0, (1, 1, 0)),  # a retried batch's exact repeat
        rev(3, "all", None, 0, (1, 1, 0)),  # unchanged revision
        rev(1, "hashtag", None, 0, (1, 0, 0)),
        rev(2, "hashtag", "null", 0, (0, 1, 0)),
        rev(1, "user", "ann", 10, (0, 0, 1)),
        rev(4, "user", "ann", 10, (0, 2, 1)),
        rev(4, "user", "Ann", 10, (5, 0, 0)),
    ]
    return spark.createDataFrame(rows, WINDOW_UPDATE_SCHEMA)


def as_dict(df, value_cols=("negative", "positive", "neutral", "batch_id")):
    return {(r["dimension"], r["key"], r["window_start"]): tuple(r[c] for c in value_cols) for r in df.collect()}


def test_latest_takes_largest_batch_and_keeps_null_keys_apart(updates):
    got = as_dict(wt.latest_window_tallies(updates))
    assert got == {
        ("all", None, ts(0)): (1, 1, 0, 3),
        ("hashtag", None, ts(0)): (1, 0, 0, 1),
        ("hashtag", "null", ts(0)): (0, 1, 0, 2),
        ("user", "ann", ts(10)): (0, 2, 1, 4),
        ("user", "Ann", ts(10)): (5, 0, 0, 4),
    }


def test_as_of_batch_ignores_later_revisions(updates):
    got = as_dict(wt.windows_as_of_batch(updates, 1))
    assert got == {
        ("all", None, ts(0)): (1, 0, 0, 1),
        ("hashtag", None, ts(0)): (1, 0, 0, 1),
        ("user", "ann", ts(10)): (0, 0, 1, 1),
    }
    assert as_dict(wt.windows_as_of_batch(updates, 99)) == as_dict(wt.latest_window_tallies(updates))


@pytest.mark.parametrize("cut", [0, 1, 2, 3, 4])
def test_upsert_equals_latest_for_every_cut_and_is_idempotent(updates, cut):
    compacted = wt.latest_window_tallies(updates.where(F.col("batch_id") <= cut))
    new_rows = updates.where(F.col("batch_id") > cut)
    merged = wt.upsert_windows(compacted, new_rows)
    again = wt.upsert_windows(merged, new_rows)
    expected = as_dict(wt.latest_window_tallies(updates))
    assert as_dict(merged) == expected
    assert as_dict(again) == expected


def test_expire_keeps_the_retention_edge(spark):
    rows = [
        rev(1, "all", None, 0, (1, 0, 0)),
        rev(1, "all", None, -366 * 86400, (0, 1, 0)),
        rev(1, "all", None, -366 * 86400 - 10, (0, 0, 1)),
    ]
    df = spark.createDataFrame(rows, WINDOW_UPDATE_SCHEMA)
    got = {k[2] for k in as_dict(wt.expire_windows(df, 366))}
    assert got == {ts(0), ts(-366 * 86400)}


def test_changelog_drops_unchanged_and_repeated_revisions(updates):
    got = sorted(
        (r["batch_id"], r["dimension"], r["key"] or "") for r in wt.window_changelog(updates).collect()
    )
    assert got == [
        (1, "all", ""),
        (1, "hashtag", ""),
        (1, "user", "ann"),
        (2, "all", ""),
        (2, "hashtag", "null"),
        (4, "user", "Ann"),
        (4, "user", "ann"),
    ]


def test_check_window_table_lists_each_broken_rule(spark, updates):
    bad = [
        rev(5, "trend", "x", 20, (1, 0, 0)),
        rev(5, "all", "x", 20, (1, 0, 0)),
        rev(5, "user", None, 20, (1, 0, 0)),
        rev(5, "all", None, 25, (1, 0, 0)),
        rev(5, "all", None, 30, (1, 0, 0), end=45),
        rev(5, "all", None, 40, (0, 0, 0)),
        rev(5, "all", None, 50, (-1, 2, 0)),
        rev(6, "user", "ann", 10, (0, 1, 1)),
    ]
    df = updates.unionByName(spark.createDataFrame(bad, WINDOW_UPDATE_SCHEMA))
    got = sorted((r["batch_id"], r["dimension"], r["key"] or "", r["rule"]) for r in wt.check_window_table(df).collect())
    assert got == [
        (5, "all", "", "bad_count"),
        (5, "all", "", "bad_count"),
        (5, "all", "", "bad_window"),
        (5, "all", "", "bad_window"),
        (5, "all", "x", "bad_key"),
        (5, "trend", "x", "bad_dimension"),
        (5, "user", "", "bad_key"),
        (6, "user", "ann", "not_monotone"),
    ]
    assert wt.check_window_table(updates).count() == 0


def test_merge_and_fetch(spark, updates):
    windows = wt.latest_window_tallies(updates)
    merged = {(r["dimension"], r["key"]): (r["negative"], r["positive"], r["neutral"], r["windows"]) for r in wt.merge_tallies(windows).collect()}
    assert merged[("all", None)] == (1, 1, 0, 1)
    assert merged[("user", "ann")] == (0, 2, 1, 1)
    fetched = wt.fetch_windows(windows, "user", "ann", F.lit(ts(10)), F.lit(ts(10))).collect()
    assert [(r["negative"], r["positive"], r["neutral"]) for r in fetched] == [(0, 2, 1)]
    assert wt.fetch_windows(windows, "user", "ann", F.lit(ts(11)), F.lit(ts(100))).count() == 0
    assert wt.fetch_windows(windows, "hashtag", None, F.lit(ts(0)), F.lit(ts(0))).count() == 1


def test_encode_tally_json_round_trips(updates):
    rows = wt.encode_tally_json(wt.latest_window_tallies(updates)).select(
        "value", F.from_json("value", "negative bigint, positive bigint, neutral bigint").alias("p")
    ).collect()
    assert {(r["p"]["negative"], r["p"]["positive"], r["p"]["neutral"]) for r in rows} == {
        (1, 1, 0), (1, 0, 0), (0, 1, 0), (0, 2, 1), (5, 0, 0)
    }

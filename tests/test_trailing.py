import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from moodgauge.operators.tallies import window_table
from moodgauge.plans import trailing
from moodgauge.schemas import LABELLED_SCHEMA, WINDOW_UPDATE_SCHEMA

T0 = dt.datetime(2024, 1, 31)
MS = dt.timedelta(milliseconds=1)

# Labelled rows at the edges of windows and ranges: (id, ms from T0, nick, body, sentiment).
EDGE_ROWS = [
    ("1", 0, "ann", "#blue", "POSITIVE"),
    ("2", 9999, "ann", "#red", "VERY_POSITIVE"),
    ("3", 10000, "bob", "#red", "NEGATIVE"),
    ("4", -1, "bob", "#blue", "NEUTRAL"),
    ("5", -86400000, "ann", "#blue", "VERY_NEGATIVE"),
    ("6", -86393000, None, "#Blue", "POSITIVE"),
    ("7", -86400001, "ann", "#blue", "NEGATIVE"),
    ("8", -2592000000, "bob", "plain", "positive"),
    ("9", -31536000000, "bob", "#red", "POSITIVE"),
    ("10", -31536000001, "bob", "#red", "POSITIVE"),
]

EXPECTED = {
    0: {
        "last_day": (1, 3, 1),
        "last_month": (2, 3, 2),
        "last_year": (2, 4, 2),
        "ann": (1, 2, 0),
        "nobody": (0, 0, 0),
        "blue": (1, 1, 1),
    },
    5: {
        "last_day": (0, 2, 1),
        "last_month": (2, 3, 1),
        "last_year": (2, 3, 2),
        "ann": (0, 2, 0),
        "nobody": (0, 0, 0),
        "blue": (0, 1, 1),
    },
}


@pytest.fixture(scope="module")
def windows(spark):
    rows = [(i, None, nick, body, T0 + ms * MS, s) for i, ms, nick, body, s in EDGE_ROWS]
    posts = spark.createDataFrame(rows, LABELLED_SCHEMA)
    return window_table(posts).cache()


def tally(df):
    r = df.first()
    return (r["negative"], r["positive"], r["neutral"])


@pytest.mark.parametrize("shift", [0, 5])
def test_trailing_queries_at_range_edges(windows, shift):
    as_of = F.lit(T0 + dt.timedelta(seconds=shift))
    exp = EXPECTED[shift]
    assert tally(trailing.last_day(windows, as_of)) == exp["last_day"]
    assert tally(trailing.last_month(windows, as_of)) == exp["last_month"]
    assert tally(trailing.last_year(windows, as_of)) == exp["last_year"]
    assert tally(trailing.user_last_day(windows, "ann", as_of)) == exp["ann"]
    assert tally(trailing.user_last_day(windows, "nobody", as_of)) == exp["nobody"]
    assert tally(trailing.hashtag_last_day(windows, "blue", as_of)) == exp["blue"]
    report = {r["report"]: (r["negative"], r["positive"], r["neutral"]) for r in trailing.horizon_report(windows, "ann", as_of).collect()}
    assert report == {
        "all_day": exp["last_day"],
        "all_month": exp["last_month"],
        "all_year": exp["last_year"],
        "user_day": exp["ann"],
    }


def test_range_requests_match_single_queries(spark, windows):
    as_of = T0 + dt.timedelta(seconds=5)
    reqs = spark.createDataFrame(
        [
            (1, "/lastday", "stray", as_of),
            (2, "/lastmonth", None, as_of),
            (3, "/lastyear", None, T0),
            (4, "/user", "ann", T0),
            (5, "/#", "blue", as_of),
            (6, "/#", "#blue", as_of),
            (7, "/LastDay", None, as_of),
            (8, "/user", "ann", None),
            (8, "/user", "ann", None),
            (9, "/user", " ann", T0),
        ],
        "request_id bigint, route string, key string, as_of timestamp",
    )
    got = {r["request_id"]: (r["status"], r["negative"], r["positive"], r["neutral"]) for r in trailing.answer_range_requests(reqs, windows).collect()}
    assert got == {
        1: ("ok", 0, 2, 1),
        2: ("ok", 2, 3, 1),
        3: ("ok", 2, 4, 2),
        4: ("ok", 1, 2, 0),
        5: ("ok", 0, 1, 1),
        6: ("ok", 0, 0, 0),
        7: ("unknown_route", None, None, None),
        8: ("missing_as_of", None, None, None),
        9: ("ok", 0, 0, 0),
    }


def test_request_bounds(spark):
    reqs = spark.createDataFrame(
        [(1, "/lastyear", None, T0), (2, "/trending", None, T0), (3, "/user", "x", None)],
        "request_id bigint, route string, key string, as_of timestamp",
    )
    got = {r["request_id"]: (r["days"], r["range_start"], r["range_end"]) for r in trailing.request_bounds(reqs).collect()}
    assert got[1] == (365, T0 - dt.timedelta(days=365), T0)
    assert got[2] == (None, None, None)
    assert got[3] == (None, None, None)


def test_day_month_year_are_nested_for_every_key(spark, sf001):
    updates = spark.read.parquet(os.path.join(sf001, "window_updates.parquet"))
    from moodgauge.operators.window_table import latest_window_tallies

    got = trailing.trailing_tallies_all_keys(latest_window_tallies(updates))
    broken = got.where(
        " OR ".join(f"day_{c} > month_{c} OR month_{c} > year_{c}" for c in ("negative", "positive", "neutral"))
    )
    assert got.count() > 0
    assert broken.count() == 0


def test_range_answers_with_many_days_and_keys(spark):
    """Prefix-sum answers against a direct filter-and-sum, over windows spread across days."""
    rows = []
    for i in range(400):
        start = T0 - dt.timedelta(seconds=10 * (i * 997 % 40000))
        rows.append((1, "all", None, start, start + dt.timedelta(seconds=10), i % 3, i % 5, 1))
        rows.append((1, "user", f"u{i % 4}", start, start + dt.timedelta(seconds=10), 1, i % 2, 0))
    windows = spark.createDataFrame(rows, WINDOW_UPDATE_SCHEMA).dropDuplicates(["dimension", "key", "window_start"])
    reqs = []
    for j in range(60):
        as_of = T0 - dt.timedelta(seconds=j * 3607)
        reqs.append((j, ["/lastday", "/lastmonth", "/user"][j % 3], f"u{j % 5}", as_of))
    requests = spark.createDataFrame(reqs, "request_id bigint, route string, key string, as_of timestamp")
    got = {r["request_id"]: (r["negative"], r["positive"], r["neutral"]) for r in trailing.answer_range_requests(requests, windows).collect()}
    for j, route, key, as_of in reqs:
        if route == "/user":
            expected = tally(trailing.user_last_day(windows, key, F.lit(as_of)))
        elif route == "/lastday":
            expected = tally(trailing.last_day(windows, F.lit(as_of)))
        else:
            expected = tally(trailing.last_month(windows, F.lit(as_of)))
        assert got[j] == expected, (j, route, key)

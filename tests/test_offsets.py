import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq

from moodgauge.schemas import RECORD_SCHEMA
from moodgauge.sources import offsets

T0 = dt.datetime(2024, 1, 31)


def rec(partition, offset, seconds):
    return (None, b"{}", "posts", partition, offset, T0 + dt.timedelta(seconds=seconds), 0)


def test_late_records_small(spark):
    day = 86_390
    rows = [
        rec(0, 0, 0),
        rec(0, 1, day + 5),
        rec(0, 2, 4),  # 86,391 s behind offset 1: late
        rec(0, 2, 4),  # landed repeat
        rec(0, 3, 5),  # exactly 86,390 s behind: not late
        rec(1, 0, 0),  # another partition's history does not count
        rec(0, (1 << 20) + 7, 0),  # a later offset block still sees the earlier blocks
    ]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    got = {(r["partition"], r["offset"]): r["lateness_us"] for r in offsets.late_records_by_partition(df).collect()}
    assert got == {(0, 2): (day + 1) * 1_000_000, (0, (1 << 20) + 7): (day + 5) * 1_000_000}


def test_late_records_match_a_sequential_scan(spark, sf001):
    path = os.path.join(sf001, "tweet_records.parquet")
    seen = {}
    for r in pq.read_table(path, columns=["topic", "partition", "offset", "timestamp"]).to_pylist():
        seen[(r["topic"], r["partition"], r["offset"])] = r["timestamp"]
    by_part = defaultdict(list)
    for (t, p, o), ts in seen.items():
        by_part[(t, p)].append((o, ts))
    expected = {}
    for (t, p), items in by_part.items():
        newest = None
        for o, ts in sorted(items):
            if newest is not None and (newest - ts).total_seconds() * 1e6 > 86_390_000_000:
                expected[(t, p, o)] = round((newest - ts).total_seconds() * 1e6)
            newest = ts if newest is None else max(newest, ts)
    df = spark.read.schema(RECORD_SCHEMA).parquet(path)
    got = {(r["topic"], r["partition"], r["offset"]): r["lateness_us"] for r in offsets.late_records_by_partition(df, block=64).collect()}
    assert got == expected


def test_consumer_lag_and_resume(spark):
    recs = spark.createDataFrame([rec(0, o, o) for o in range(10, 20)] + [rec(1, o, o) for o in range(5)] + [rec(2, 0, 0)], RECORD_SCHEMA)
    commits = spark.createDataFrame(
        [
            ("g", "posts", 0, 12, T0),
            ("g", "posts", 0, 15, T0 + dt.timedelta(hours=1)),
            ("g", "posts", 0, 15, T0 + dt.timedelta(hours=1)),
            ("g", "posts", 1, 9, T0),  # beyond the last landed offset plus one: reset to latest
            ("g", "posts", 3, 4, T0),  # partition without landed records
            ("h", "posts", 2, 1, T0),  # commit at the end: nothing to read
        ],
        "group_id string, topic string, partition int, offset bigint, committed_at timestamp",
    )
    lag = {(r["group_id"], r["partition"]): (r["committed_offset"], r["end_offset"], r["lag"]) for r in offsets.consumer_lag(commits, recs).collect()}
    assert lag == {
        ("g", 0): (15, 20, 5),
        ("g", 1): (9, 5, -4),
        ("g", 3): (4, None, None),
        ("h", 2): (1, 1, 0),
    }
    resumed = sorted((r["partition"], r["offset"]) for r in offsets.resume_from_committed_offsets(recs, commits, "g").collect())
    assert resumed == [(0, o) for o in range(15, 20)]
    assert offsets.resume_from_committed_offsets(recs, commits, "h").count() == 0

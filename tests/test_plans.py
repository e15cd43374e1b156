"""Physical-plan properties the jobs rely on at scale, read from ``explain()``."""

import re

from moodgauge import jobs
from moodgauge.operators.tallies import window_table
from moodgauge.sources.records import decode_tweets
from moodgauge.sources.tables import read_records


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, flags=re.M))


def test_trailing_range_bounds_reach_the_scan(spark, sf001, capsys):
    plan = plan_of(jobs.last_day(spark, sf001, as_of="2026-11-01 00:00:00"), capsys)
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "GreaterThanOrEqual(window_start" in pushed
    assert "LessThanOrEqual(window_start" in pushed
    assert "EqualTo(dimension,all)" in pushed


def test_latest_revision_uses_hash_aggregation(spark, sf001, capsys):
    plan = plan_of(jobs.latest_window_tallies(spark, sf001), capsys)
    assert nodes(plan, "HashAggregate") >= 1 and nodes(plan, "SortAggregate") == 0


def test_window_table_is_one_shuffle(spark, sf001, capsys):
    posts = spark.read.parquet(f"{sf001}/labelled_tweets.parquet")
    plan = plan_of(window_table(posts), capsys)
    assert nodes(plan, "Exchange") == 1
    assert nodes(plan, "Generate") == 1


def test_records_last_day_reads_only_about_a_day(spark, sf001, capsys):
    plan = plan_of(jobs.records_last_day(spark, sf001), capsys)
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "GreaterThanOrEqual(timestamp" in pushed and "LessThan(timestamp" in pushed

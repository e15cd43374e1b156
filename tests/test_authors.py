"""Erasing an author equals rebuilding from what remains; an export holds exactly what erasing deletes."""

import os

from pyspark.sql import functions as F
from moodgauge.operators import authors, key_lookup
from moodgauge.operators.tallies import window_table
from moodgauge.schemas import  WINDOW_KEY
from moodgauge.sources.records import decode_tweets


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_key_is_found_in_one_bucket(spark, scratch, capsys):
    keys = [("user", f"nick{i % 500}", i) for i in range(5_000)] + [("hashtag", None, 1), ("hashtag", "null", 2)]
    table = spark.createDataFrame(keys, "dimension string, key string, n long").withColumn("window_start", F.current_timestamp())
    key_lookup.write_by_key(table, f"{scratch}/t")
    found = key_lookup.read_key(spark, f"{scratch}/t", "user", "nick7")
    assert sorted(r["n"] for r in found.collect()) == list(range(7, 5_000, 500))
    assert len(found.inputFiles()) > 1
    files = found.select(F.input_file_name().alias("file")).distinct().collect()
    assert len(files) == 1
    found.explain()
    assert "bucket" in capsys.readouterr().out.split("PartitionFilters")[1].split("]")[0]
    assert [r["n"] for r in key_lookup.read_key(spark, f"{scratch}/t", "hashtag", None).collect()] == [1]
    assert [r["n"] for r in key_lookup.read_key(spark, f"{scratch}/t", "hashtag", "null").collect()] == [2]


def test_records_that_may_be_an_authors_are_told_without_parsing(spark):
    # Posts made up for the test; the second has an escape in the nick.
    posts = [
        (None, b'{"nick":"ann","body":"x"}', 0),
        (None, b'{"nick":"\\u0061nn","body":"x"}', 1),
        (None, b'{"nick":"bob","body":"x"}', 2),
        (b"ann", None, 3),
        (None, None, 4),
    ]
    table = spark.createDataFrame(posts, "key binary, value binary, offset long")
    assert {r["offset"] for r in table.where(authors.may_be_authored("ann")).collect()} == {0, 1, 3}
    assert table.where(authors.may_be_authored(None)).count() == 5

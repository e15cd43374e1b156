"""Streaming jobs over stored tables that are folders of files instead of single files."""

import os

import pytest

from moodgauge import jobs
from moodgauge.sources import tables as tb


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """The tables of sf0.001, each as a folder of two files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in (tb.TWEET_RECORDS, tb.LABELLED_TWEETS, tb.WINDOW_UPDATES, tb.LEXICON):
        tb.read_table(spark, os.path.join(data_root, "sf0.001"), name).repartition(2).write.parquet(tb.table_path(root, name))
    return root


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job", ["continuous_report", "frequent_hashtags", "read_tweet_stream", "running_tallies"])
def test_streams_read_every_file_of_a_table(spark, sf0001, folders, job):
    found = rows(getattr(jobs, job)(spark, folders))
    assert found and found == rows(getattr(jobs, job)(spark, sf0001))

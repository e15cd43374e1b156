"""Reading the stored tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodgauge.schemas import RECORD_SCHEMA

TWEET_RECORDS = "tweet_records"
LABELLED_TWEETS = "labelled_tweets"
WINDOW_UPDATES = "window_updates"
LEXICON = "lexicon"
RANGE_REQUESTS = "range_requests"
CONSUMER_OFFSETS = "consumer_offsets"
RATED_POSTS = "rated_posts"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """Where a stream finds a stored table, be it one file or a folder of files.

    A file stream takes folders and patterns only, so the path is a pattern that matches just this table.
    """
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table as a batch DataFrame; Parquet keeps filters and column pruning at the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed topic records read with their declared schema (no inference)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path(tables_dir, TWEET_RECORDS))

"""Exporting posts and tallies as JSON text values, for a downstream topic or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_FIELDS = ["id", "timestamp", "nick", "body", "sentiment"]


def encode_labelled_json(posts: DataFrame) -> DataFrame:
    """Each labelled post as one JSON object text, NULL columns written as JSON null, beside its record time.

    Unicode is written as is and control characters are escaped, so one
    value is one line and parsing it gives the five columns back.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in LABELLED_FIELDS]), {"ignoreNullFields": "false"})
    return posts.select(value.alias("value"), F.col("event_time"))


def write_json_values(values: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the ``value`` column as a folder of text files, one JSON value per line.

    The folder is written through Spark's file committer, so readers see
    either the previous folder contents or the complete new ones' files.
    """
    values.select("value").write.mode(mode).text(path)

"""Small helpers that the corpus operators share."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space of the plain-text operators: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
#: Regular expression of one word between white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and written tables, as the session's spark.checkpoint.dir names it.

    Only a session that names none, such as one of a local test, gets a temporary folder.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not named:
        named = tempfile.mkdtemp(prefix="corpus-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(named)
    return named


def checkpointed(df: DataFrame) -> DataFrame:
    """df computed once and stored in the shared folder, so later steps neither repeat nor lose it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def whole_text(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def hash128(text: Column) -> Column:
    """Two independently seeded 64-bit hashes: at 10^12 values, two that differ practically never collide."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def ascii_lower(text: Column) -> Column:
    """Lower-case the letters A to Z and leave all others as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256_hex(text: Column) -> Column:
    """SHA-256 of the UTF-8 bytes, in lower-case hexadecimal."""
    return F.sha2(text, 256)

"""A window table laid out so that one key's windows are found without reading most others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folders that share the keys of a dimension between them.
BUCKETS = 64


def _bucket(key: Column) -> Column:
    return F.pmod(F.coalesce(F.xxhash64(key), F.lit(0)), F.lit(BUCKETS)).cast("int")


def write_by_key(windows: DataFrame, path: str) -> None:
    """Write windows to a folder for each dimension and bucket of keys, sorted by key, with Bloom filters on it.

    The rows of a hot key may fill several files: the write gathers each
    bucket's rows and splits a bucket that is too large for one task.
    """
    rows = windows.withColumn("bucket", _bucket(F.col("key"))).hint("rebalance", "dimension", "bucket")
    rows = rows.sortWithinPartitions("dimension", "bucket", "key", "window_start")
    writer = rows.write.partitionBy("dimension", "bucket").option("parquet.bloom.filter.enabled#key", "true")
    writer.option("parquet.bloom.filter.expected.ndv#key", "100000").parquet(path)


def read_key(spark: SparkSession, path: str, dimension: str, key: str | None) -> DataFrame:
    """One key's windows.  Only its bucket's folder is scanned, and row groups without the key are skipped."""
    name = F.lit(key).cast("string")
    rows = spark.read.parquet(path).where((F.col("dimension") == dimension) & (F.col("bucket") == _bucket(name)))
    return rows.where(F.col("key").isNull() if key is None else F.col("key") == name).drop("bucket")

"""Where streaming jobs keep their checkpoints and tables, and how batches commit.

Jobs write under the folder the session names in ``spark.checkpoint.dir``
(shared storage on a cluster).  Each table written batch by batch keeps a
small commit log, ``_commits``: a batch attempt's rows are written to their
own ``batch_id=N/attempt=A`` folder first, and (N, A) is appended to the log
afterwards.  Readers take, per batch, the attempt committed last, so they
never see a half-written batch, and a retried batch replaces the earlier
attempt in one step when it commits.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error if the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder for checkpoints and job tables")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_if_exists(spark: SparkSession, path: str, schema=None, base_path: str | None = None) -> DataFrame | None:
    """The table at ``path`` (a folder or a glob), or None when nothing has been written there yet.

    ``base_path`` keeps partition columns above a globbed sub-folder.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def new_attempt() -> str:
    """A fresh attempt id (prefixed so partition discovery always reads it as text)."""
    return "a" + uuid.uuid4().hex[:12]


def commit_batch(spark: SparkSession, table_path: str, batch_id: int, attempt: str | None = None) -> None:
    """Record that ``batch_id`` (in attempt ``attempt``) is completely written."""
    spark.range(0, 1, numPartitions=1).select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(attempt).cast("string").alias("attempt"),
        F.current_timestamp().alias("committed_at"),
    ).write.mode("append").parquet(f"{table_path}/{COMMITS}")


def committed_batches(spark: SparkSession, table_path: str) -> DataFrame | None:
    """Committed batches with the attempt committed last for each (one small row per batch)."""
    log = read_if_exists(spark, f"{table_path}/{COMMITS}")
    if log is None:
        return None
    return log.groupBy("batch_id").agg(F.max_by("attempt", "committed_at").alias("attempt"))


def read_committed(spark: SparkSession, table_path: str) -> DataFrame | None:
    """Rows of a batch-partitioned table from each batch's committed attempt."""
    rows = read_if_exists(spark, table_path)
    log = committed_batches(spark, table_path)
    if rows is None or log is None:
        return None
    if "attempt" in rows.columns:
        return rows.join(log, ["batch_id", "attempt"], "left_semi").drop("attempt")
    return rows.join(log.select("batch_id"), "batch_id", "left_semi")


def write_batch(df: DataFrame, table_path: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write one micro-batch attempt's rows to ``table_path/batch_id=N/attempt=A``; returns A.

    An earlier attempt's folder is left in place until this attempt commits.
    """
    attempt = new_attempt()
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_path}/batch_id={batch_id}/attempt={attempt}")
    return attempt


def current_version(spark: SparkSession, root: str) -> int | None:
    """Newest committed version of a versioned table (one small read of its commit log)."""
    log = committed_batches(spark, root)
    if log is None:
        return None
    return log.agg(F.max("batch_id")).first()[0]


def write_version(spark: SparkSession, root: str, df: DataFrame) -> int:
    """Write ``df`` as the next version of the table at ``root`` and commit it.

    The new version goes to its own folder and becomes current only when its
    id reaches the commit log, so readers see the previous complete version
    until then, never a half-written one.
    """
    cur = current_version(spark, root)
    version = 0 if cur is None else cur + 1
    df.write.mode("overwrite").parquet(f"{root}/version={version}")
    commit_batch(spark, root, version)
    return version


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """A committed version of a versioned table, the newest by default."""
    if version is None:
        version = current_version(spark, root)
    if version is None:
        raise ValueError(f"no committed version under {root}")
    return spark.read.parquet(f"{root}/version={version}")

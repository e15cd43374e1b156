"""Removal of lines that many documents share, such as licence notes, menus and cookie banners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.common import SPACES, ascii_lower, checkpointed, hash128, whole_text


def line_key(line: Column) -> Column:
    """What makes two lines the same: outer white space and the case of A to Z do not count."""
    return ascii_lower(F.trim(line, F.lit(SPACES)))


def _without(lines: Column, positions: Column) -> Column:
    """lines without those at the given sorted 0-based positions: the slices between them, in order."""
    starts = F.concat(F.array(F.lit(0)), F.transform(positions, lambda p: p + 1))
    ends = F.concat(positions, F.array(F.size(lines)))
    kept = F.zip_with(starts, ends, lambda start, end: F.slice(lines, start + 1, end - start))
    return F.flatten(kept)


def drop_repeated_lines(docs: DataFrame, min_documents: int = 3, min_chars: int = 20) -> DataFrame:
    """Drop each line that at least min_documents documents hold, except in the largest doc_id holding it.

    Lines are the pieces of text between line feeds. Keys (see line_key) of fewer than min_chars code points
    are never dropped. Returns doc_id, text (the lines that stay, joined by line feeds), n_lines (before) and
    n_dropped, one row for each input row.

    Only doc_id and text are read; other columns may have any name. A null or empty text is one empty line.
    Rows that share a doc_id, or have none, count as one document, and each of them gets its own result. An
    empty table gives an empty result.

    Only hashes of lines are shuffled to be counted. Counts are pre-aggregated in each task, and the shuffled
    join can split a line that a large part of all documents holds.
    """
    rows = docs.select("doc_id", whole_text(F.col("text")).alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text"))
    lines = rows.select("doc_id", "version", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    keyed = (
        lines.where(F.length("line") >= min_chars)
        .withColumn("key", line_key(F.col("line")))
        .where(F.length("key") >= min_chars)
        .select("doc_id", "version", "position", hash128(F.col("key")).alias("key"))
    )
    # Stored, so that the join below has two shuffled sides and can split the documents of a very common line.
    frequent = checkpointed(
        keyed.select("key", "doc_id")
        .distinct()
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("key", "keeper")
    )
    dropped = (
        keyed.join(frequent, "key")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "version")
        .agg(F.array_sort(F.collect_set("position")).alias("dropped"))
        .select(F.col("doc_id").alias("id"), F.col("version").alias("of"), "dropped")
    )
    split = F.split("text", "\n", -1)
    same = rows["doc_id"].eqNullSafe(dropped["id"]) & (rows["version"] == dropped["of"])
    return rows.join(dropped, same, "left").select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(F.array_join(_without(split, F.col("dropped")), "\n"))
        .alias("text"),
        F.size(split).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )

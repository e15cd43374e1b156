"""Exact de-duplication of texts by recipes of content-defined chunks.

A text is cut where its own content says so, so equal stretches give equal chunks. Chunks get identifiers that
stand for one content only. Two texts are equal if their ordered lists of identifiers, their recipes, are
equal. A long text moves once at most, chunk by chunk; grouping the documents moves only recipes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.common import checkpointed, sha256_hex, whole_text

#: A chunk ends after the first sentence end, comma or semicolon behind its 1,000th character, or after 8,000.
CHUNK = r"(?s).{1000,7999}?[.!?,;\n]|.{1,8000}"


def normalised(text: Column) -> Column:
    """The text with each run of white space replaced by one space; null is empty."""
    return F.regexp_replace(whole_text(text), r"[\x20\x09-\x0D]+", " ")


def sha256(chunk: Column) -> Column:
    """The identifier of a chunk: its SHA-256 digest."""
    return F.unhex(F.sha2(chunk, 256))


def group_copies(docs: DataFrame, identifier: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group documents whose texts are equal but for white space; the smallest doc_id of a group stays.

    Returns doc_id, keep_id (the doc_id that stays), group_size, kept and text_sha256 (of the normalised text),
    one row for each input row.

    Only doc_id and text are read; other columns may have any name. Null, empty and blank texts: null equals
    empty, and any run of white space equals one space. Rows that repeat a doc_id count each; all those of the
    smallest doc_id are kept. A group of rows without doc_id keeps all. An empty table gives an empty result.

    Every distinct chunk is checked against its identifier. Should two contents share one, both are identified
    by their full content instead. With SHA-256 there are none, so the list of such identifiers stays empty.
    Equal chunks and recipes are combined in each task before they are shuffled, and the join that hands the
    result back to the copies can be split, so a large group of copies does not meet in one task.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    chunks = F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))
    distinct = texts.select(F.explode(chunks).alias("chunk")).distinct()
    shared = distinct.groupBy(identifier(F.col("chunk")).alias("id")).count().where(F.col("count") > 1)
    ambiguous = [bytes(row["id"]) for row in shared.select(F.col("id").cast("binary")).collect()]

    def verified(chunk: Column) -> Column:
        short = identifier(chunk).cast("binary")
        return F.when(short.isin(ambiguous), F.encode(chunk, "UTF-8")).otherwise(short) if ambiguous else short

    recipes = checkpointed(
        texts.select("doc_id", sha256_hex(F.col("text")).alias("text_sha256"), F.transform(chunks, verified).alias("recipe"))
    )
    groups = checkpointed(
        recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return recipes.join(groups, "recipe").select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """docs, with all their columns, without the documents that group_copies would not keep."""
    copies = group_copies(docs).where(~F.col("kept")).select(F.col("doc_id").alias("copy_id"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"))
    return rows.join(copies, F.col("row_id") == F.col("copy_id"), "left_anti").select("row.*")

"""What is stored about one author: finding it, handing it over, and erasing it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.schemas import POST_FIELDS, RECORD_KEY, TALLY_COLUMNS, USER, WINDOW_KEY
from moodgauge.sources.records import decode_tweets, post_fields, with_validation


def most_active_author(records: DataFrame) -> str | None:
    """The nick with the most valid distinct records (ties: the smallest by code point)."""
    counts = decode_tweets(records).where(F.col("nick").isNotNull()).groupBy("nick").count()
    first = counts.orderBy(F.desc("count"), F.asc("nick")).first()
    return first["nick"] if first else None


def busiest_author(windows: DataFrame) -> str | None:
    """The same author from the window table of these records: each of their posts counts in one window of the author."""
    posts = F.sum(sum(F.col(c) for c in TALLY_COLUMNS)).alias("posts")
    first = windows.where(F.col("dimension") == USER).groupBy("key").agg(posts).orderBy(F.desc("posts"), F.asc("key")).first()
    return first["key"] if first else None


def may_be_authored(nick: str | None) -> Column:
    """Whether a record can be the author's at all, told without parsing its value.

    A nick stands in the value as it is, unless the value has escapes.
    """
    if nick is None:
        return F.lit(True)
    name, value = F.encode(F.lit(nick), "UTF-8"), F.col("value")
    written = F.contains(value, name) | F.contains(value, F.encode(F.lit("\\"), "UTF-8"))
    return F.coalesce(written, F.lit(False)) | F.coalesce(F.col("key") == name, F.lit(False))


def with_author(records: DataFrame, nick: str | None) -> DataFrame:
    """records with ``valid`` and ``authored``: whether each is valid and whether it is the author's.

    A record is the author's when it is valid and its nick equals ``nick``
    exactly, or when its key is ``nick`` in UTF-8, valid or not.
    """
    name = F.lit(nick).cast("string")
    sent_by = post_fields(F.col("_v"), F.col("value").cast("string"))[POST_FIELDS.index("nick")]
    valid = F.col("reason").isNull()
    authored = (valid & sent_by.eqNullSafe(name)) | F.col("key").eqNullSafe(F.encode(name, "UTF-8"))
    marked = with_validation(records).select(*records.columns, valid.alias("valid"), authored.alias("authored"))
    return marked.withColumn("authored", F.coalesce("authored", F.lit(False)))


def authored_records(records: DataFrame, nick: str | None) -> DataFrame:
    """Each distinct record of the author once, with its raw value and whether it is valid."""
    # De-duplicated first, so that all tasks share the parsing however few files there are.
    candidates = records.where(may_be_authored(nick)).dropDuplicates(RECORD_KEY)
    mine = with_author(candidates, nick).where("authored")
    return mine.select(*RECORD_KEY, "timestamp", "value", "valid")


def subtract_windows(windows: DataFrame, deleted: DataFrame) -> DataFrame:
    """The windows in which deleted posts counted, with the counts that remain (three zeros where none do).

    ``deleted`` holds the tallies of the deleted posts alone, so no other post
    is read or labelled again.
    """
    gone = deleted.select(*[F.col(c).alias(f"_{c}") for c in WINDOW_KEY + TALLY_COLUMNS])
    same = F.lit(True)
    for c in WINDOW_KEY:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    left = [(F.col(c) - F.col(f"_{c}")).alias(c) for c in TALLY_COLUMNS]
    return windows.join(gone, same).select(*WINDOW_KEY, "window_end", *left)


def correct_windows(windows: DataFrame, corrections: DataFrame) -> DataFrame:
    """The window table with the corrected windows in place of the old ones, and without emptied windows."""
    fixed = corrections.select(*[F.col(c).alias(f"_{c}") for c in WINDOW_KEY], F.struct(*TALLY_COLUMNS).alias("_now"))
    same = F.lit(True)
    for c in WINDOW_KEY:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    joined = windows.join(fixed, same, "left")
    now = [F.coalesce(F.col(f"_now.{c}"), F.col(c)).alias(c) for c in TALLY_COLUMNS]
    corrected = joined.select(*WINDOW_KEY, "window_end", *now)
    return corrected.where(sum(F.col(c) for c in TALLY_COLUMNS) > 0)

"""Reading and maintaining the window table.

The window table holds running tallies: each micro-batch writes one row for
every window it changed, carrying that window's running total as of the
batch.  A window (dimension, key, window_start; a NULL key is a value of its
own) is therefore read at its latest revision, never by summing revisions.

All operators here group or partition by the full window key, so even the
overall dimension (one NULL key) spreads over as many groups as it has
windows; no single task ever holds one key's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.functions.timing import WINDOW_SECONDS, MICROS
from moodgauge.schemas import ALL, DIMENSIONS, TALLY_COLUMNS, USER, WINDOW_COLUMNS, WINDOW_KEY

REVISION_COLUMNS = WINDOW_COLUMNS + ["batch_id"]


def _latest(updates: DataFrame) -> DataFrame:
    """Each window's values from its row with the largest batch_id.

    One ``max_by`` per primitive column (rather than one over a struct)
    keeps fixed-width aggregation buffers, so Spark plans a hash aggregate
    with map-side partial aggregation instead of sorting every row.  The
    row with the largest batch_id is unique up to exact copies, so the
    columns all come from the same revision.
    """
    batch = F.col("batch_id")
    return updates.groupBy(*WINDOW_KEY).agg(
        F.max_by("window_end", batch).alias("window_end"),
        *[F.max_by(c, batch).alias(c) for c in TALLY_COLUMNS],
        F.max(batch).alias("batch_id"),
    )


def latest_window_tallies(updates: DataFrame) -> DataFrame:
    """One row per window from its revision with the largest batch_id.

    Rows equal in (batch_id, window) are copies of one revision, so the
    aggregate needs no de-duplication first.  Filters a caller adds on
    dimension, key or window_start are pushed below the aggregate to the scan.
    """
    return _latest(updates)


def windows_as_of_batch(updates: DataFrame, batch: int | Column) -> DataFrame:
    """The window table as it stood after ``batch``: later revisions and windows are ignored."""
    cut = batch if isinstance(batch, Column) else F.lit(batch)
    return _latest(updates.where(F.col("batch_id") <= cut))


def upsert_windows(compacted: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge new revisions into a compacted table; per window the larger batch_id wins.

    Idempotent: merging the same rows again changes nothing, because a row
    already present ties with itself.
    """
    cols = REVISION_COLUMNS
    return _latest(compacted.select(*cols).unionByName(new_rows.select(*cols)))


def expire_windows(updates: DataFrame, retention_days: int = 366, newest: Column | None = None) -> DataFrame:
    """Compact to the latest revision per window and drop windows older than the retention.

    A window is kept when its start is at or after the newest window start in
    the whole table minus ``retention_days`` days of 86,400 s.
    """
    if newest is None:
        newest = updates.select(F.max("window_start")).scalar()
    cutoff = F.timestamp_micros(F.unix_micros(newest) - F.lit(retention_days * 86_400 * MICROS))
    return _latest(updates.where(F.col("window_start") >= cutoff))


def batch_liveness(updates: DataFrame, retention_days: int = 366) -> DataFrame:
    """One row per batch: its distinct rows, how many of them are live, and whether it can go.

    A row is live when it is the latest revision of its window and the window
    starts at or after the newest start in the table minus ``retention_days``
    days of 86,400 s.  A batch without live rows serves no answer.
    """
    newest = updates.select(F.max("window_start")).scalar()
    cutoff = F.timestamp_micros(F.unix_micros(newest) - F.lit(retention_days * 86_400 * MICROS))
    distinct = updates.select("batch_id", *WINDOW_KEY).repartition(*WINDOW_KEY).dropDuplicates()
    latest = F.max("batch_id").over(Window.partitionBy(*WINDOW_KEY))
    live = (F.col("batch_id") == F.col("latest")) & (F.col("window_start") >= cutoff)
    return (
        distinct.withColumn("latest", latest)
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(live).alias("live_rows"))
        .withColumn("removed", F.col("live_rows") == 0)
    )


def window_changelog(updates: DataFrame) -> DataFrame:
    """Revisions that changed a window: its first, and any whose counters differ from the previous one.

    Exact repeats are dropped first.  Each window's revisions are ordered by
    batch_id within a partition of one window, which is small however hot
    the key.
    """
    distinct = updates.repartition(*WINDOW_KEY).dropDuplicates(["batch_id"] + WINDOW_KEY)
    w = Window.partitionBy(*WINDOW_KEY).orderBy("batch_id")
    prev = F.lag(F.struct(*[F.col(c) for c in TALLY_COLUMNS])).over(w)
    cur = F.struct(*[F.col(c) for c in TALLY_COLUMNS])
    changed = prev.isNull() | (prev != cur)
    return distinct.withColumn("_changed", changed).where("_changed").select("batch_id", *WINDOW_COLUMNS)


def check_window_table(updates: DataFrame) -> DataFrame:
    """Rows of the window table that break one of its rules, one row per (row, rule).

    ``bad_dimension``: dimension not 'all', 'user' or 'hashtag'.
    ``bad_key``: a key on 'all', or no key on 'user'.
    ``bad_window``: start not a whole multiple of 10 s, or end not start + 10 s.
    ``bad_count``: a negative counter, or all three zero.
    ``not_monotone``: a counter below the same counter of an earlier revision.
    """
    distinct = updates.repartition(*WINDOW_KEY).dropDuplicates(["batch_id"] + WINDOW_KEY)
    earlier = Window.partitionBy(*WINDOW_KEY).orderBy("batch_id").rangeBetween(Window.unboundedPreceding, -1)
    size = WINDOW_SECONDS * MICROS
    start_us = F.unix_micros("window_start")
    rules = {
        "bad_dimension": ~F.col("dimension").isin(*DIMENSIONS),
        "bad_key": ((F.col("dimension") == ALL) & F.col("key").isNotNull())
        | ((F.col("dimension") == USER) & F.col("key").isNull()),
        "bad_window": (F.pmod(start_us, F.lit(size)) != 0)
        | (F.unix_micros("window_end") != start_us + F.lit(size)),
        "bad_count": (F.least(*[F.col(c) for c in TALLY_COLUMNS]) < 0)
        | ((F.col("negative") == 0) & (F.col("positive") == 0) & (F.col("neutral") == 0)),
        "not_monotone": F.greatest(
            *[F.col(c) < F.max(c).over(earlier) for c in TALLY_COLUMNS]
        ),
    }
    flagged = distinct.select(
        "batch_id",
        *WINDOW_KEY,
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]).alias("_rules"),
    )
    return flagged.select("batch_id", *WINDOW_KEY, F.explode(F.array_compact("_rules")).alias("rule"))


def merge_tallies(windows: DataFrame) -> DataFrame:
    """Sum each (dimension, key)'s window counters over all its windows, and count the windows.

    Partial aggregation combines map-side, so the overall dimension's single
    key sends one row per task to the final aggregate, not one per window.
    """
    return windows.groupBy("dimension", "key").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in TALLY_COLUMNS],
        F.count(F.lit(1)).alias("windows"),
    )


def fetch_windows(windows: DataFrame, dimension: str, key: str | Column | None, start: Column, end: Column) -> DataFrame:
    """One key's windows whose start lies in [start, end], oldest first.

    The key compares exactly; a NULL key matches only the NULL key.
    """
    k = key if isinstance(key, Column) else F.lit(key).cast("string")
    return (
        windows.where(
            (F.col("dimension") == dimension)
            & F.col("key").eqNullSafe(k)
            & F.col("window_start").between(start, end)
        )
        .select("window_start", "window_end", *TALLY_COLUMNS)
        .orderBy("window_start")
    )


def encode_tally_json(windows: DataFrame) -> DataFrame:
    """Each window's tally as a JSON object text with integer fields negative, positive and neutral."""
    return windows.select(
        *WINDOW_KEY,
        F.to_json(F.struct(*[F.col(c) for c in TALLY_COLUMNS])).alias("value"),
    )

"""Tallies per key over intervals of several lengths, kept up to date from window revisions.

Days serve charts; hours, days and 32-day spans nest in each other, so that any
long range is a short sum.  An interval that a revision touches is worked out
anew from the windows, never corrected by differences: applying revisions again,
also after a stop half-way, leaves the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.functions.polarity import sum_tallies
from moodgauge.functions.timing import MICROS, window_start
from moodgauge.schemas import TALLY_COLUMNS

#: Lengths of the nested intervals in hours; each is a multiple of the one before.
HOURS = (1, 24, 768)
HOUR = 3_600 * MICROS
INTERVAL_KEY = ["dimension", "key", "hours", "interval_start"]


def interval_tallies(windows: DataFrame) -> DataFrame:
    """One row per key and interval of each length with at least one window; counters are summed over its windows."""
    starts = [F.struct(F.lit(h).alias("hours"), window_start(F.col("window_start"), 3_600 * h).alias("interval_start")) for h in HOURS]
    spread = windows.select("dimension", "key", F.inline(F.array(*starts)), *TALLY_COLUMNS)
    return spread.groupBy(*INTERVAL_KEY).agg(*sum_tallies())


def interval_span(start: Column) -> Column:
    """Start of the longest interval that holds ``start``; all shorter ones lie within one of these."""
    return window_start(start, 3_600 * HOURS[-1])


def refresh(
    table: DataFrame,
    windows: DataFrame,
    new_rows: DataFrame,
    summed: Callable[[DataFrame], DataFrame],
    window_span: Column,
    row_span: Column,
) -> DataFrame:
    """``table`` with the spans that ``new_rows`` touch worked out anew.

    ``windows`` holds each window's latest revision, ``new_rows`` included, and
    ``summed`` makes the table from windows.  ``window_span`` and ``row_span``
    name the span of a window and of a row of the table.
    """
    touched = new_rows.select(F.col("dimension").alias("_d"), F.col("key").alias("_k"), window_span.alias("_s")).distinct()

    def joined(rows: DataFrame, span: Column, how: str) -> DataFrame:
        same = (F.col("dimension") == F.col("_d")) & F.col("key").eqNullSafe(F.col("_k")) & (F.col("_span") == F.col("_s"))
        return rows.withColumn("_span", span).join(touched, same, how).drop("_span")

    return joined(table, row_span, "left_anti").unionByName(summed(joined(windows, window_span, "left_semi")))


def refresh_intervals(table: DataFrame, windows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The interval table after new revisions; intervals of all lengths follow."""
    spans = interval_span(F.col("window_start")), interval_span(F.col("interval_start"))
    return refresh(table, windows, new_rows, interval_tallies, *spans)


def cover(start: int, end: int) -> list[tuple[int, int, int]]:
    """The fewest intervals that make up the hours start to end (exclusive, since the epoch).

    Returns runs (length in hours, first, end) in whole hours: long intervals
    in the middle, shorter ones towards both ends.
    """
    runs, middle = [], None
    for hours in reversed(HOURS):
        low, high = -(-start // hours) * hours, end // hours * hours
        if middle is None:
            if low < high:
                runs.append((hours, low, high))
                middle = (low, high)
        else:
            runs += [(hours, a, b) for a, b in ((low, middle[0]), (middle[1], high)) if a < b]
            middle = (low, high)
    return runs


def range_tally(intervals: DataFrame, windows: DataFrame, dimension: str, key: str | None, start: int, end: int) -> DataFrame:
    """One key's tally over the windows that start in [start, end] (microseconds since the epoch).

    Whole hours come from ``intervals``, a year from 11 long and at most about
    a hundred shorter ones; ``windows`` is read for the broken hours at both ends.
    """
    first, last = -(-start // HOUR), (end + 1) // HOUR
    mine = (F.col("dimension") == dimension) & F.col("key").eqNullSafe(F.lit(key).cast("string"))

    def between(column: str, low: int, high: int) -> Column:
        return (F.col(column) >= F.timestamp_micros(F.lit(low))) & (F.col(column) < F.timestamp_micros(F.lit(high)))

    whole = F.lit(False)
    for hours, a, b in cover(first, last):
        whole = whole | ((F.col("hours") == hours) & between("interval_start", a * HOUR, b * HOUR))
    if first < last:
        edges = between("window_start", start, first * HOUR) | between("window_start", last * HOUR, end + 1)
    else:
        edges = between("window_start", start, end + 1)
    parts = intervals.where(mine & whole).select(*TALLY_COLUMNS).unionAll(windows.where(mine & edges).select(*TALLY_COLUMNS))
    return parts.agg(*sum_tallies())

"""Event-time windows and trailing ranges, in plain epoch arithmetic.

All arithmetic is on microseconds since the epoch, so neither the session
time zone nor daylight saving can shift a window or a range.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_SECONDS = 10
DAY_SECONDS = 86_400
MICROS = 1_000_000

# Trailing horizons of the query routes, in days of 86,400 s.
DAY, MONTH, YEAR = 1, 30, 365

# Route -> (dimension, days).  Routes are matched exactly.
ROUTES = {
    "/lastday": ("all", DAY),
    "/lastmonth": ("all", MONTH),
    "/lastyear": ("all", YEAR),
    "/user": ("user", DAY),
    "/#": ("hashtag", DAY),
}


def window_start(ts: Column, seconds: int = WINDOW_SECONDS) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts``; windows are [start, start + size)."""
    us = F.unix_micros(ts)
    size = seconds * MICROS
    return F.timestamp_micros(us - F.pmod(us, F.lit(size)))


def greatest_time(df, column: str) -> Column:
    """The greatest timestamp of a column as a literal; NULL for an empty table.

    It is read as microseconds, since a Python datetime without a zone is
    ambiguous in the hour that repeats when clocks go back.
    """
    return F.timestamp_micros(F.lit(df.agg(F.max(F.unix_micros(column))).first()[0]).cast("bigint"))


def shift_seconds(ts: Column, seconds) -> Column:
    """``ts`` moved by a whole number of seconds (a column or an int), exactly."""
    step = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(ts) + step.cast("bigint") * F.lit(MICROS))


def trailing_start(as_of: Column, days) -> Column:
    """Start of the trailing range of ``days`` 24-hour days ending at ``as_of``."""
    d = days if isinstance(days, Column) else F.lit(days)
    return F.timestamp_micros(F.unix_micros(as_of) - d.cast("bigint") * F.lit(DAY_SECONDS * MICROS))


def in_trailing_range(ts: Column, as_of: Column, days) -> Column:
    """True when ``ts`` lies in [as_of - days, as_of], both ends included."""
    return ts.between(trailing_start(as_of, days), as_of)

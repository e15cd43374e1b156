"""Trailing-range questions answered from the window table.

A trailing range of ``days`` ends at a clock reading ``as_of`` and starts
``days`` x 86,400 s earlier, both ends included.  Windows are chosen by their
start alone: a window that starts in range counts whole even if it ends after
``as_of``; one that starts before the range is out even if it ends inside.
Ranges use epoch arithmetic only, so time zones play no part.

Every function takes the window table already reduced to its latest revision
(``latest_window_tallies``).  Their range filters sit on the window key, so
Catalyst pushes them below that reduction to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.functions.polarity import format_tally, sum_tallies
from moodgauge.functions.timing import DAY, MICROS, MONTH, ROUTES, YEAR, greatest_time, in_trailing_range, trailing_start
from moodgauge.schemas import ALL, HASHTAG, TALLY_COLUMNS, USER


def newest_window_start(windows: DataFrame) -> Column:
    """The greatest window start in the table, as a literal (the default clock reading).

    It is read once, when the query is built, so every range of a query uses
    the same reading and both range bounds reach the Parquet scan as
    literals.  Only that one value reaches the driver.
    """
    return greatest_time(windows, "window_start")


def _as_of(windows: DataFrame, as_of) -> Column:
    if as_of is None:
        return newest_window_start(windows)
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp")


def _range_filter(windows: DataFrame, as_of, days: int) -> Column:
    """window_start in [as_of - days, as_of]."""
    return in_trailing_range(F.col("window_start"), _as_of(windows, as_of), days)


def _key_filter(dimension: str, key) -> Column:
    cond = F.col("dimension") == dimension
    if dimension != ALL:
        k = key if isinstance(key, Column) else F.lit(key).cast("string")
        cond = cond & F.col("key").eqNullSafe(k)
    return cond


def trailing_tally(windows: DataFrame, dimension: str, key, days: int, as_of=None) -> DataFrame:
    """One row: counters summed over one key's windows starting in the trailing range; zeros when none."""
    return windows.where(_key_filter(dimension, key) & _range_filter(windows, as_of, days)).agg(*sum_tallies())


def last_day(windows: DataFrame, as_of=None) -> DataFrame:
    """Overall tally for the trailing 24 hours."""
    return trailing_tally(windows, ALL, None, DAY, as_of)


def last_month(windows: DataFrame, as_of=None) -> DataFrame:
    """Overall tally for the trailing 30 days of 86,400 s (not a calendar month)."""
    return trailing_tally(windows, ALL, None, MONTH, as_of)


def last_year(windows: DataFrame, as_of=None) -> DataFrame:
    """Overall tally for the trailing 365 days of 86,400 s, leap years or not."""
    return trailing_tally(windows, ALL, None, YEAR, as_of)


def user_last_day(windows: DataFrame, nick, as_of=None) -> DataFrame:
    """One author's tally for the trailing 24 hours; the nick compares exactly."""
    return trailing_tally(windows, USER, nick, DAY, as_of)


def hashtag_last_day(windows: DataFrame, tag, as_of=None) -> DataFrame:
    """One hashtag's tally for the trailing 24 hours; the bare tag compares exactly, case kept."""
    return trailing_tally(windows, HASHTAG, tag, DAY, as_of)


def horizon_report(windows: DataFrame, nick, as_of=None) -> DataFrame:
    """Overall day, month and year tallies plus one author's day tally, from one clock reading.

    A single scan of the year range feeds all four reports through
    conditional sums; the four results are then stacked into rows.
    """
    t = _as_of(windows, as_of)
    start = F.col("window_start")
    overall = _key_filter(ALL, None)
    author = _key_filter(USER, nick)
    reports = {
        "all_day": overall & in_trailing_range(start, t, DAY),
        "all_month": overall & in_trailing_range(start, t, MONTH),
        "all_year": overall & in_trailing_range(start, t, YEAR),
        "user_day": author & in_trailing_range(start, t, DAY),
    }
    sums = windows.where((overall | author) & in_trailing_range(start, t, YEAR)).agg(
        *[c for name, cond in reports.items() for c in sum_tallies(prefix=f"{name}__", where=cond)]
    )
    parts = ", ".join(
        f"'{name}', " + ", ".join(f"`{name}__{c}`" for c in TALLY_COLUMNS) for name in reports
    )
    return sums.selectExpr(f"stack({len(reports)}, {parts}) as (report, negative, positive, neutral)")


def trailing_tallies_all_keys(windows: DataFrame, as_of=None) -> DataFrame:
    """Day, month and year tallies for every key with a window in the trailing year.

    One scan of the year range and one aggregation by (dimension, key); the
    overall dimension's single key is combined map-side before the shuffle.
    """
    t = _as_of(windows, as_of)
    start = F.col("window_start")
    aggs = []
    for prefix, days in (("day_", DAY), ("month_", MONTH), ("year_", YEAR)):
        aggs += sum_tallies(prefix=prefix, where=in_trailing_range(start, t, days))
    return windows.where(in_trailing_range(start, t, YEAR)).groupBy("dimension", "key").agg(*aggs)


def format_key_tallies(totals: DataFrame) -> DataFrame:
    """Each key's summed tally rendered as the report line 'Negative = N Positive = P Neutral = U'."""
    return totals.select(
        "dimension", "key", format_tally(F.col("negative"), F.col("positive"), F.col("neutral")).alias("text")
    )


def _route_column(index: int, default=None) -> Column:
    expr = None
    for route, spec in ROUTES.items():
        cond = F.col("route") == route
        expr = F.when(cond, F.lit(spec[index])) if expr is None else expr.when(cond, F.lit(spec[index]))
    return expr.otherwise(F.lit(default))


def request_bounds(requests: DataFrame) -> DataFrame:
    """Each distinct request's trailing range: days from its exact route, start and end from its clock reading.

    Unknown routes and missing clock readings give NULL days and bounds.
    """
    distinct = requests.dropDuplicates(["request_id"])
    days = _route_column(1).cast("int")
    days = F.when(F.col("as_of").isNotNull(), days)
    return distinct.select(
        "request_id",
        days.alias("days"),
        trailing_start(F.col("as_of"), days).alias("range_start"),
        F.when(days.isNotNull(), F.col("as_of")).alias("range_end"),
    )


def _day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS)).cast("bigint")


def answer_range_requests(requests: DataFrame, windows: DataFrame) -> DataFrame:
    """Answer every distinct trailing-range request from the window table.

    Each answer is a difference of two prefix sums, cum(as_of) - cum(start - 1 us),
    where cum(t) sums one key's windows starting at or before t.  cum(t) is
    split at UTC day boundaries:

    * whole days before t's day come from a per-key running sum over daily
      totals, filled densely over the key's days so a probe finds it by an
      equi-join (a key's daily rows are bounded by the table's span in days);
    * the part of t's own day comes from one running sum over that day's
      windows and the probes that fall in it, partitioned by (dimension, key,
      day), so a partition holds at most one day of one key.

    No request is ever paired with all of a key's windows, and the overall
    dimension's single key is cut into days rather than held in one task.
    The distinct requests, their probes and the requested keys' windows are
    each used by several branches, so each is computed once and
    checkpointed to the session's checkpoint folder.
    """
    distinct = requests.dropDuplicates(["request_id"])
    dimension = _route_column(0).cast("string")
    days = _route_column(1).cast("int")
    status = (
        F.when(dimension.isNull(), F.lit("unknown_route"))
        .when(F.col("as_of").isNull(), F.lit("missing_as_of"))
        .otherwise(F.lit("ok"))
    )
    reqs = distinct.select(
        "request_id",
        "route",
        "key",
        "as_of",
        status.alias("status"),
        dimension.alias("_dim"),
        F.when(dimension == ALL, F.lit(None).cast("string")).otherwise(F.col("key")).alias("_key"),
        days.alias("_days"),
    ).checkpoint()
    # A hashtag question without a tag asks for no tag: the untagged bucket never answers it.
    ok = reqs.where((F.col("status") == "ok") & ((F.col("_dim") == ALL) | F.col("_key").isNotNull()))
    lo = F.timestamp_micros(F.unix_micros(trailing_start(F.col("as_of"), F.col("_days"))) - F.lit(1))
    probes = (
        ok.select(
            "request_id",
            F.col("_dim").alias("dimension"),
            F.col("_key").alias("key"),
            F.inline(
                F.array(
                    F.struct(F.lit(1).alias("sign"), F.col("as_of").alias("t")),
                    F.struct(F.lit(-1).alias("sign"), lo.alias("t")),
                )
            ),
        )
        .withColumn("day", _day(F.col("t")))
        .checkpoint()
    )

    wanted_keys = probes.select("dimension", "key").dropDuplicates()
    key_match = (F.col("w.dimension") == F.col("p.dimension")) & F.col("w.key").eqNullSafe(F.col("p.key"))
    wins = (
        windows.alias("w")
        .join(wanted_keys.alias("p"), key_match, "left_semi")
        .select("dimension", "key", "window_start", *TALLY_COLUMNS)
        .withColumn("day", _day(F.col("window_start")))
        .checkpoint()
    )

    # Whole days before the probe's day: dense per-key running sums over daily totals.
    daily = wins.groupBy("dimension", "key", "day").agg(*[F.sum(c).alias(c) for c in TALLY_COLUMNS])
    span = daily.groupBy("dimension", "key").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    dense = span.select("dimension", "key", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    running = Window.partitionBy("dimension", "key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    same_day = (
        (F.col("g.dimension") == F.col("t.dimension"))
        & F.col("g.key").eqNullSafe(F.col("t.key"))
        & (F.col("g.day") == F.col("t.day"))
    )
    before = (
        dense.alias("g")
        .join(daily.alias("t"), same_day, "left")
        .select("g.dimension", "g.key", "g.day", *[F.coalesce(F.col(f"t.{c}"), F.lit(0)).alias(c) for c in TALLY_COLUMNS])
        .select(
            "dimension",
            "key",
            "day",
            *[F.sum(c).over(running).alias(f"d_{c}") for c in TALLY_COLUMNS],
        )
    )
    # A probe past a key's last day reads that last day's running sum.
    last = before.groupBy("dimension", "key").agg(F.max("day").alias("last_day"))
    probe_span = probes.alias("p").join(
        last.alias("s"), (F.col("p.dimension") == F.col("s.dimension")) & F.col("p.key").eqNullSafe(F.col("s.key")), "left"
    ).select(
        "p.request_id", "p.dimension", "p.key", "p.sign",
        F.least(F.col("p.day") - 1, F.col("s.last_day")).alias("lookup_day"),
    )
    prior = probe_span.alias("q").join(
        before.alias("b"),
        (F.col("q.dimension") == F.col("b.dimension"))
        & F.col("q.key").eqNullSafe(F.col("b.key"))
        & (F.col("q.lookup_day") == F.col("b.day")),
        "left",
    ).select(
        "q.request_id",
        "q.sign",
        *[(F.col("q.sign") * F.coalesce(F.col(f"b.d_{c}"), F.lit(0))).alias(c) for c in TALLY_COLUMNS],
    )

    # The probe's own day: running sum over that day's windows, probes ordered after equal starts.
    events = wins.select(
        "dimension", "key", "day",
        F.col("window_start").alias("t"),
        F.lit(0).alias("kind"),
        F.lit(None).cast("bigint").alias("request_id"),
        F.lit(0).alias("sign"),
        *TALLY_COLUMNS,
    ).unionByName(
        probes.select(
            "dimension", "key", "day", "t",
            F.lit(1).alias("kind"),
            "request_id",
            "sign",
            *[F.lit(0).cast("bigint").alias(c) for c in TALLY_COLUMNS],
        )
    )
    in_day = Window.partitionBy("dimension", "key", "day").orderBy("t", "kind").rowsBetween(
        Window.unboundedPreceding, 0
    )
    within = events.select(
        "request_id", "kind", "sign", *[F.sum(c).over(in_day).alias(c) for c in TALLY_COLUMNS]
    ).where(F.col("kind") == 1).select(
        "request_id", "sign", *[(F.col("sign") * F.col(c)).alias(c) for c in TALLY_COLUMNS]
    )

    answers = prior.unionByName(within).groupBy("request_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in TALLY_COLUMNS]
    )
    out = reqs.join(answers, "request_id", "left")
    return out.select(
        "request_id",
        "route",
        "key",
        "as_of",
        "status",
        *[
            F.when(F.col("status") == "ok", F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
            for c in TALLY_COLUMNS
        ],
    )

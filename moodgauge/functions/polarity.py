"""Sentiment labels and the counter each one feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodgauge.schemas import TALLY_COLUMNS

# The five sentiment classes, from most negative to most positive.
VERY_NEGATIVE, NEGATIVE, NEUTRAL, POSITIVE, VERY_POSITIVE = (
    "VERY_NEGATIVE",
    "NEGATIVE",
    "NEUTRAL",
    "POSITIVE",
    "VERY_POSITIVE",
)
LABELS = (VERY_NEGATIVE, NEGATIVE, NEUTRAL, POSITIVE, VERY_POSITIVE)


def polarity(sentiment: Column) -> Column:
    """Map a label to 'negative', 'positive' or 'neutral'.

    Only the exact upper-case labels count as positive or negative; any other
    string, a padded or lower-case label, and NULL are neutral.
    """
    return (
        F.when(sentiment.isin(POSITIVE, VERY_POSITIVE), F.lit("positive"))
        .when(sentiment.isin(NEGATIVE, VERY_NEGATIVE), F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


def tally_aggs(sentiment: Column) -> list[Column]:
    """Aggregate expressions counting rows per polarity class.

    Each row adds one to exactly one counter.  ``count_if`` gives 0, never
    NULL, over no rows, and it combines map-side, so a hot group costs one
    partial row per task.
    """
    cls = polarity(sentiment)
    return [F.count_if(cls == F.lit(name)).alias(name) for name in TALLY_COLUMNS]


def sum_tallies(prefix: str = "", where: Column | None = None) -> list[Column]:
    """Sum stored counters column by column; an empty input gives zeros."""
    out = []
    for name in TALLY_COLUMNS:
        value = F.col(name) if where is None else F.when(where, F.col(name))
        out.append(F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(prefix + name))
    return out


def format_tally(negative: Column, positive: Column, neutral: Column) -> Column:
    """Render a tally as the fixed report line 'Negative = N Positive = P Neutral = U'."""
    return F.format_string("Negative = %d Positive = %d Neutral = %d", negative, positive, neutral)

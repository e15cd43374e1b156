"""Keying labelled posts for the overall, per-author and per-hashtag groupings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.functions.hashtags import first_hashtag
from moodgauge.schemas import ALL, HASHTAG, USER


def key_by_user(posts: DataFrame) -> DataFrame:
    """Posts with an author, keyed by the nick exactly as sent (no trimming or case folding)."""
    return posts.where(F.col("nick").isNotNull()).withColumn("key", F.col("nick"))


def key_by_hashtag(posts: DataFrame) -> DataFrame:
    """Every post keyed by its first hashtag; untagged posts and NULL bodies share the NULL key."""
    return posts.withColumn("key", first_hashtag(F.col("body")))


def dimension_keys(nick: str = "nick", body: str = "body", with_hashtag: bool = True):
    """The (dimension, key) pairs a post belongs to, as an array of structs.

    'all' with a NULL key always, 'user' with the nick when it is not NULL,
    and 'hashtag' with the first tag (NULL when none).
    """
    pairs = [
        F.struct(F.lit(ALL).alias("dimension"), F.lit(None).cast("string").alias("key")),
        F.when(
            F.col(nick).isNotNull(),
            F.struct(F.lit(USER).alias("dimension"), F.col(nick).alias("key")),
        ),
    ]
    if with_hashtag:
        pairs.append(F.struct(F.lit(HASHTAG).alias("dimension"), first_hashtag(F.col(body)).alias("key")))
    return F.filter(F.array(*pairs), lambda p: p.isNotNull())


def key_by_dimensions(posts: DataFrame, with_hashtag: bool = True) -> DataFrame:
    """Fan each post out to its groupings in one pass over the input.

    One generator over a single scan, so an expensive upstream column (such
    as a model label) is computed once per post, not once per grouping.
    """
    others = [c for c in posts.columns]
    return posts.select(*others, F.inline(dimension_keys(with_hashtag=with_hashtag)))

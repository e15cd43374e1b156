"""Connected components of links between documents, found by Spark joins in a logarithmic number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that can be reached from each linked id.

    links has the id columns a and b, in any order and with repeats; rows with a null link nothing. Returns id
    and component for every id in a link of two different ids. An empty table gives an empty result.

    Each step points all neighbours of an id to the smallest of them, first the larger neighbours, then the
    smaller ones, until nothing changes. Links become stars around the smallest id, so chains shorten fast.
    Minima are pre-aggregated in each task, and no step gathers the neighbours of one id.
    """
    edges = checkpointed(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where((F.col("a") != F.col("b")) & links["a"].isNotNull() & links["b"].isNotNull())
        .distinct()
    )
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("other"))
        smallest = smallest.select("id", F.least("id", "other").alias("root"))
        to_larger = edges.join(smallest, edges["b"] == smallest["id"]).select("a", F.col("root").alias("b"))
        up = to_larger.where(F.col("a") != F.col("b")).distinct()

        lower = up.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root"))
        to_smaller = up.join(lower, up["a"] == lower["id"]).select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = checkpointed(
            to_smaller.where(F.col("a") != F.col("b"))
            .unionAll(lower.select(F.col("id").alias("a"), F.col("root").alias("b")))
            .distinct()
        )
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = state

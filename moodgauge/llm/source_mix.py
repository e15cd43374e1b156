"""Mixing of document sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents. A document's virtual finish time is the running number of words
of its source up to and with it, divided by the source's share of the mix. Taking documents in that order
serves every source in proportion to its share all along, and the mix ends when the total budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.llm.common import WORD, checkpointed, whole_text

#: A source is divided into runs of about this many documents, each summed in one task.
RUN_ROWS = 100_000


def n_words(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_passes: int = 3) -> DataFrame:
    """How many words each source gives to a mix as large as all sources together.

    sizes has source and size, one row per document. Sources, ordered by code point with null last, take the
    weights in turn. No target passes max_passes times its source's size; what is over goes to the others by
    weight. Returns source, source_size, documents and target.

    With sources sorted by how soon they reach their limit, the level at which the rest share what is left
    follows from running sums. These run over one row per source, not over documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    soonest = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(order) - 1) % len(weights)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    return (
        totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("limit", F.col("source_size") * max_passes)
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("shared", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("shared") * F.col("weight")))
        .select("source", "source_size", "documents", "target")
    )


def queue_documents(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_passes: int = 3, seed: int = 17
) -> tuple[DataFrame, DataFrame]:
    """Sizes and targets of all documents, and the copies that the mix takes, in the order of the mix.

    The first result has doc_id, version, size, source, source_size and target for each row of docs. The second
    has doc_id, version, size, pass (0 for the first time that a document is taken), words and finish, its virtual
    finish time, sorted by that over all partitions. The budget is spent at time 1. Of the document that a source
    is serving then, words counts only what is due by that time; for all others it is the size. A source too
    small for its target is gone through again, up to max_passes times.

    Only doc_id, source and text are read; other columns may have any name. Null and empty texts have size 0
    and are taken once. Null is a source of its own. Repeated rows are documents of their own; which of two
    equal rows comes first makes no difference. An empty table gives an empty mix. The order depends on
    doc_id, version (a hash of the text) and seed alone, so reruns agree.

    Texts stay where they are: only sizes are shuffled. A large source is cut into runs by shuffled position,
    so no task holds a whole source.
    """
    text = whole_text(F.col("text"))
    sizes = checkpointed(
        docs.select("doc_id", F.xxhash64(text).alias("version"), "source", n_words(text).alias("size"))
    )
    targets = source_targets(sizes, weights, max_passes).withColumnRenamed("source", "of")
    rows = sizes.join(targets, sizes["source"].eqNullSafe(targets["of"])).drop("of")

    # Shuffled position from 0 to 1; the top bits choose the run.
    shuffled = rows.withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "version")).withColumn(
        "run", F.floor((F.col("key") / F.lit(2.0**64) + 0.5) * F.ceil(F.col("documents") / RUN_ROWS))
    )
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        shuffled.groupBy("source", "run")
        .agg(F.sum("size").alias("run_size"))
        .select(
            F.col("source").alias("of"),
            F.col("run").alias("at"),
            F.coalesce(F.sum("run_size").over(earlier), F.lit(0)).alias("words_before"),
        )
    )
    within = Window.partitionBy("source", "run").orderBy("key", "doc_id", "version")
    served = (
        shuffled.withColumn("served", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .join(runs, F.col("source").eqNullSafe(F.col("of")) & (F.col("run") == F.col("at")))
        .withColumn("served", F.col("served") + F.col("words_before"))
    )
    passes = F.sequence(F.lit(0), F.when(F.col("size") > 0, F.lit(max_passes - 1)).otherwise(F.lit(0)))
    reached = F.col("served") + F.col("pass") * F.col("source_size")
    due = F.round(F.col("target") - reached + F.col("size")).cast("long")
    taken = (
        served.withColumn("pass", F.explode(passes))
        .withColumn("words", F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), due)))
        .where((F.col("size") == 0) | (F.col("words") > 0))
        .withColumn("finish", F.when(F.col("target") > 0, reached / F.col("target")).otherwise(F.lit(0.0)))
        .select("doc_id", "version", "size", "pass", "words", "finish")
        .orderBy("finish", "doc_id", "version", "pass")
    )
    return rows.select("doc_id", "version", "size", "source", "source_size", "target"), taken


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_passes: int = 3) -> DataFrame:
    """The mixed documents with all their columns, in the order of the mix; one taken twice is there twice.

    See queue_documents for the rules. Texts stay whole: of the last document that each source serves, the mix has
    all if at least half is due, and else nothing. Rows that repeat both doc_id and text come along with each other.
    """
    _, taken = queue_documents(docs, weights, max_passes)
    queue = (
        taken.where(F.col("words") * 2 >= F.col("size"))
        .groupBy(F.struct("doc_id", "version").alias("queued"), "pass")
        .agg(F.min("finish").alias("finish"))
        .select("queued", F.struct("finish", "queued", "pass").alias("turn"))
    )
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct("doc_id", F.xxhash64(whole_text(F.col("text"))).alias("version")).alias("document"),
    )
    mixed = rows.join(queue, F.col("document").eqNullSafe(F.col("queued")))
    return mixed.orderBy("turn").select("row.*")

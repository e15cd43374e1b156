"""How filters of a corpus overlap: what each removes in every order, alone, and on top of the others.

One of the filters drops texts that stand elsewhere in the corpus. A counting Bloom filter over all texts clears
those that are surely unique; only the others are shuffled, to find the smallest doc_id of each full text. Each
document then becomes a list of the filters it fails, and all figures are sums over counts of such lists.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.common import WORD, checkpointed, whole_text

#: Slots in one row of the Bloom filter: the bits of one bitmap of Spark's bitmap functions.
SLOTS = 32_768
#: Slots for each document; with two marks a text, about one unique text in thirty stays in doubt.
SLOTS_PER_DOCUMENT = 10
#: Most rows of the filter, which is broadcast: 65,536 bitmaps of 4 KB. Beyond 200 million documents more texts stay in doubt.
MOST_BITMAPS = 1 << 16

#: Filters that judge a text on its own. A document fails where the condition holds.
TEXT_FILTERS = {
    "A": lambda text, words: F.size(words) < 100,
    "B": lambda text, words: 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
    "C": lambda text, words: 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
    "D": lambda text, words: text.rlike("[#$%&*|]"),
}
#: The filter that drops a text which a smaller doc_id has too.
REPEATS = "E"


def _bitmap(bitmaps: int) -> Column:
    """The row of the Bloom filter that holds a text's slots, from the upper bits of its hash."""
    return F.pmod(F.shiftright("digest", 30), F.lit(bitmaps))


def _slots() -> tuple[Column, Column]:
    """The two slots that a text marks there, from lower bits."""
    return F.col("digest").bitwiseAND(SLOTS - 1), F.shiftright("digest", 15).bitwiseAND(SLOTS - 1)


def _crowded_slots(texts: DataFrame, bitmaps: int) -> DataFrame:
    """The counting Bloom filter: in each bitmap, the slots that were marked more than once.

    Marks are counted in each task first, so a text with many copies moves as one number for each task.
    """
    slots = texts.select(_bitmap(bitmaps).alias("bitmap"), F.explode(F.array(*_slots())).alias("slot"))
    crowded = slots.groupBy("bitmap", "slot").count().where(F.col("count") > 1)
    return crowded.groupBy("bitmap").agg(F.bitmap_construct_agg("slot").alias("crowded"))


def _with_doubt(texts: DataFrame, crowded: DataFrame, bitmaps: int) -> DataFrame:
    """texts with the column doubtful: false where the Bloom filter proves a text unique."""

    def marked(slot: Column) -> Column:
        byte = F.substring("crowded", F.shiftright(slot, 3).cast("int") + 1, F.lit(1))
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), slot.bitwiseAND(7).cast("int")) == 1

    first, second = _slots()
    rows = texts.withColumn("bitmap", _bitmap(bitmaps)).join(F.broadcast(crowded), "bitmap", "left")
    return rows.withColumn("doubtful", F.coalesce(marked(first) & marked(second), F.lit(False))).drop("bitmap", "crowded")


def failed_filters(docs: DataFrame) -> DataFrame:
    """The filters that each document fails, as an array of their letters in alphabetical order.

    Returns doc_id, part (the document's lang) and failed, one row for each input row.

    Only doc_id, text and lang are read; other columns may have any name. A null text counts as empty, a null lang
    as ''. Only a smaller doc_id makes a text a repeat, so rows that share a doc_id don't fail for each other, and
    rows without one never do. Very long texts are read whole. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", whole_text(F.col("text")).alias("text"), whole_text(F.col("lang")).alias("part"))
    texts = texts.withColumn("digest", F.xxhash64("text"))
    worded = texts.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    checks = [F.when(fails(F.col("text"), F.col("words")), F.lit(name)) for name, fails in TEXT_FILTERS.items()]
    judged = checkpointed(worded.select("doc_id", "part", "digest", F.array_compact(F.array(*checks)).alias("failed")))

    bitmaps = min(MOST_BITMAPS, judged.count() * SLOTS_PER_DOCUMENT // SLOTS + 1)
    crowded = checkpointed(_crowded_slots(judged, bitmaps))
    doubtful = _with_doubt(texts.select("doc_id", "text", "digest"), crowded, bitmaps).where("doubtful")
    # The first document of each doubtful text. It may be the only one: the Bloom filter can err on that side.
    first = doubtful.groupBy("text").agg(F.min("doc_id").alias("first_id")).select("first_id", F.xxhash64("text").alias("of"))

    is_first = (F.col("doc_id") == F.col("first_id")) & (F.col("digest") == F.col("of"))
    known = _with_doubt(judged, crowded, bitmaps).join(first, is_first, "left")
    repeats = F.col("doubtful") & F.col("doc_id").isNotNull() & F.col("first_id").isNull()
    failed = F.when(repeats, F.array_append("failed", F.lit(REPEATS))).otherwise(F.col("failed"))
    return known.select("doc_id", "part", failed.alias("failed"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes in each step of all orders in which the filters can be applied.

    labels has doc_id, quality and toxic (1 or 0); documents without a label are neither good nor toxic, and of
    several labels for one doc_id any 1 counts. Returns one row for each part of the corpus (see failed_filters),
    filter_order and step, with the numbers of documents

    - kept after the step, and removed by it;
    - redundant: failing the step's filter, but removed before;
    - unique_fails: failing this filter only;
    - good_lost and toxic_lost: removed by the step and labelled so;
    - shapley: removed by this filter, summed over all orders. Divided by their number it is the filter's fair
      share of all that the filters remove together.

    The corpus is read for its documents' failures alone. They are summed to one row for each set of failed
    filters, and all orders are worked out from those sums. Odd rows are treated as in failed_filters.
    """
    labelled = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic")
    )
    documents = failed_filters(docs).join(labelled, F.col("doc_id") == F.col("labelled_id"), "left")
    masks = documents.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("all"), F.count("good").alias("good"), F.count("toxic").alias("toxic")
    )

    names = sorted([*TEXT_FILTERS, REPEATS])
    orders = ["".join(order) for order in permutations(names)]
    steps = masks.withColumn("filter_order", F.explode(F.lit(orders))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(names))))
    )
    fails = F.array_contains("failed", F.substring("filter_order", F.col("step"), F.lit(1)))
    before = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    gone = F.exists("failed", lambda name: F.contains(before, name))

    def total(number: str | Column, where: Column) -> Column:
        return F.sum(F.when(where, number if isinstance(number, Column) else F.col(number)).otherwise(0)).cast("long")

    each_order = F.col("all") * F.lit(factorial(len(names))) / F.size("failed")
    return steps.groupBy("part", "filter_order", "step").agg(
        total("all", ~fails & ~gone).alias("kept"),
        total("all", fails & ~gone).alias("removed"),
        total("all", fails & gone).alias("redundant"),
        total("all", fails & (F.size("failed") == 1)).alias("unique_fails"),
        total("good", fails & ~gone).alias("good_lost"),
        total("toxic", fails & ~gone).alias("toxic_lost"),
        total(each_order, fails).alias("shapley"),
    )

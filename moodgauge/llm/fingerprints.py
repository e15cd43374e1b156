"""Fingerprints of texts that add up: the sum of wide vectors hashed from their paragraphs.

A text's fingerprint does not depend on the order of its paragraphs, and inserting or deleting one adds or
subtracts its vector. Each vector has two parts. The digest numbers come from the paragraph as a whole and tell
equal texts. The sketch numbers count hash bits over its runs of three words and tell how alike texts are.
Everything is a built-in function or an aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.llm.common import checkpointed, sha256_hex, whole_text

#: 64-bit hashes of a paragraph; each gives two numbers that are summed modulo 2^32.
DIGEST_HASHES = 8
#: Sketch numbers, one for each bit of a 64-bit hash. No text has 2^31 word runs, so 32 bits hold each.
BITS = 64


def paragraphs(text: Column) -> Column:
    return F.split(text, "\n", -1)


def digest(text: Column) -> Column:
    """Sums, modulo 2^32, of the numbers that seeded hashes give for each paragraph: 128 hexadecimal digits."""

    def summed(seed: int) -> Column:
        def add(total: Column, paragraph: Column) -> Column:
            value = F.xxhash64(F.lit(seed), paragraph)
            low, high = value.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(value, 32)
            return F.struct(
                (total["low"] + low).bitwiseAND(0xFFFFFFFF).alias("low"),
                (total["high"] + high).bitwiseAND(0xFFFFFFFF).alias("high"),
            )

        zero = F.struct(F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high"))
        return F.aggregate(
            paragraphs(text), zero, add, lambda t: F.format_string("%08x%08x", t["high"], t["low"])
        )

    return F.concat(*map(summed, range(DIGEST_HASHES)))


def word_runs(text: Column) -> Column:
    """Hashes of each word of a paragraph with the two after it, for all paragraphs."""

    def hashed(words: Column) -> Column:
        return F.transform(words, lambda word, at: F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)))

    # A one-element array gives the list of words a name, so it is made once for each paragraph.
    words = F.transform(paragraphs(text), lambda paragraph: F.split(paragraph, " "))
    return F.flatten(F.transform(words, hashed))


def fingerprint(texts: DataFrame, *keys: str) -> DataFrame:
    """keys, digest and sketch of the column text; equal rows are one.

    The sketch has a whole number for each bit of the hashes of word runs: how often it is set less how often it
    is not. Two bits are counted in one 64-bit sum.
    """
    hashed = texts.select(*keys, digest(F.col("text")).alias("digest"), word_runs(F.col("text")).alias("runs"))
    runs = hashed.select(*keys, "digest", F.explode("runs").alias("run"))
    half = BITS // 2
    pairs = [F.sum(F.shiftrightunsigned("run", bit).bitwiseAND(0x100000001)).alias(f"bits{bit}") for bit in range(half)]
    counted = runs.groupBy(*keys, "digest").agg(F.count(F.lit(1)).alias("runs"), *pairs)
    low = [F.col(f"bits{bit}").bitwiseAND(0xFFFFFFFF) for bit in range(half)]
    high = [F.shiftrightunsigned(f"bits{bit}", 32) for bit in range(half)]
    numbers = [2 * count - F.col("runs") for count in (*low, *high)]
    return counted.select(*keys, "digest", F.array(*numbers).cast("array<int>").alias("sketch"))


def likeness(a: Column, b: Column) -> Column:
    """How alike two sketches are, from 0 to 1; equal ones give 1.

    It estimates twice the number of word runs that two texts share, divided by all they have.
    """
    products = F.zip_with(a, b, lambda x, y: F.struct((x * 1.0 * y).alias("both"), (x * 1.0 * x + y * 1.0 * y).alias("all")))
    zero = F.struct(F.lit(0.0).alias("both"), F.lit(0.0).alias("all"))
    return F.aggregate(
        products,
        zero,
        lambda t, p: F.struct((t["both"] + p["both"]).alias("both"), (t["all"] + p["all"]).alias("all")),
        lambda t: F.when(t["all"] == 0, 1.0).otherwise(F.greatest(F.lit(0.0), 2 * t["both"] / t["all"])),
    )


def followers(keys: DataFrame) -> DataFrame:
    """key and next: for each distinct key the next smaller one, and for the smallest the largest.

    Keys are cut into ranges, neighbours are found within each, and one row for each range links them up.
    """
    ranged = keys.distinct().repartitionByRange(F.desc("key")).withColumn("range", F.spark_partition_id())
    ranged = checkpointed(ranged)
    firsts = ranged.groupBy("range").agg(F.max("key").alias("first"))
    by_range = Window.orderBy("range")
    largest = F.max("first").over(Window.partitionBy())
    firsts = firsts.select(F.col("range").alias("of"), F.coalesce(F.lead("first").over(by_range), largest).alias("after"))
    inside = F.lead("key").over(Window.partitionBy("range").orderBy(F.desc("key")))
    return (
        ranged.withColumn("inside", inside)
        .join(firsts, F.col("range") == F.col("of"))
        .select("key", F.coalesce("inside", "after").alias("next"))
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited one, and tell how alike the text is to that and to the next text.

    The edited text has its second half replaced by as much of the start of the next document, in descending
    order of doc_id; the first follows the last. Returns doc_id, n_chars, edited_sha256 (of the edited text), digest,
    sketch, edited_digest, edited_sketch, near_edited and near_next, one row for each input row.

    Only doc_id and text are read; other columns may have any name. Null texts are empty, and empty texts are
    alike. Rows that share a doc_id are put in order by a hash of their text; equal rows count as one and get the
    same result. Rows without doc_id come last. An empty table gives an empty result.
    """
    text = whole_text(F.col("text"))
    rows = docs.select(F.struct("doc_id", F.xxhash64(text).alias("version")).alias("key"), text.alias("text"))
    sizes = checkpointed(rows.select("key", F.length("text").cast("long").alias("n_chars")))
    after = checkpointed(followers(sizes.select("key")))

    # What each document gets from the next one: as much of its start as the document gives up.
    half = F.floor(F.col("n_chars") / 2).cast("int")
    given_up = sizes.distinct().select(F.col("key").alias("to"), half.alias("size"))
    wanted = after.join(given_up, F.col("key") == F.col("to")).select("to", "next", "size")
    starts = rows.join(wanted, F.col("key") == F.col("next")).select(
        "to", "size", F.substr("text", F.lit(1), F.col("size")).alias("start")
    )
    stays = F.substr("text", F.lit(1), F.length("text") - F.col("size"))
    edited = rows.join(starts, F.col("key") == F.col("to")).select("key", F.concat(stays, "start").alias("text"))

    own = checkpointed(fingerprint(rows, "key"))
    other = fingerprint(edited.withColumn("sha256", sha256_hex(F.col("text"))), "key", "sha256").select(
        F.col("key").alias("edited_key"),
        F.col("sha256").alias("edited_sha256"),
        F.col("digest").alias("edited_digest"),
        F.col("sketch").alias("edited_sketch"),
    )
    following = own.select(F.col("key").alias("next_key"), F.col("sketch").alias("next_sketch"))
    return (
        sizes.join(own, "key")
        .join(other, F.col("key") == F.col("edited_key"))
        .join(after.withColumnRenamed("key", "before"), F.col("key") == F.col("before"))
        .join(following, F.col("next") == F.col("next_key"))
        .select(
            "key.doc_id",
            *("n_chars", "edited_sha256", "digest", "sketch", "edited_digest", "edited_sketch"),
            likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
            likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        )
    )

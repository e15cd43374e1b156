"""Near-duplicate documents: MinHash sketches find candidates, full shingle sets decide.

Each text is sketched by one-permutation hashing: one pass over its shingles fills a row of bins with minima,
and empty bins borrow from filled ones chosen by hashing (optimal densification). Documents that agree on a band
of bins meet in a bucket. In a bucket all are compared with one centre only, so candidate pairs grow with the
documents and not with their square. What such a star leaves apart is then compared in blocks, as far as documents
share rare shingles, so that no link that could join two groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.common import checkpointed
from moodgauge.llm.components import connected_components

#: Bins of a sketch. Texts at the least similarity of 0.8 share one of the 64 bands of 8 bins with a chance of
#: 0.99999; texts of similarity 0.3 do so with a chance of 0.004.
BANDS, ROWS = 64, 8
BINS = BANDS * ROWS
#: Documents of a family, and shingles of them, in a block; two blocks are compared with each other in one task.
BLOCK, BLOCK_SHINGLES = 400, 4_000_000
#: Shingles are counted in 2 to the power of this many slots.
SLOT_BITS = 22
#: Shingles compared at once within a block.
COLUMNS = 4096
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of so many words, A to Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    runs = np.full(len(found) - size + 1, size, np.uint64)
    for k in range(size):
        runs = _mix(runs * np.uint64(31) + hashes[k : k + len(runs)])
    return np.unique(runs)


#: For each bin, a rank of all bins, in an order of its own; while it is empty, it borrows from the first filled one.
RANKS = _mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS).argsort().argsort().astype(np.uint16)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band; equal bands of two sketches hint at similar shingle sets."""
    bins = np.full(BINS, EMPTY)
    # Shingles are sorted, so bins by their leading bits are runs, each with its minimum of remixed values.
    places = (shingles >> np.uint64(64 - 9)).astype(np.int64)
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    bins[places[starts]] = np.minimum.reduceat(_mix(shingles), starts)
    empty = np.flatnonzero(bins == EMPTY)
    if len(empty):
        filled = places[starts]
        bins[empty] = bins[filled[RANKS[empty].take(filled, axis=1).argmin(axis=1)]]
    bands = np.arange(BANDS, dtype=np.uint64)
    for row in bins.reshape(BANDS, ROWS).T:
        bands = _mix(bands * np.uint64(31) + row)
    return bands


def _lists(found: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64))


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_id (a digest of the shingle set) and bands of each document."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    _lists([sketch(s) if len(s) else s for s in sets]),
                ],
                names=["doc_id", "n_shingles", "set_id", "bands"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(sketched, "doc_id long, n_shingles long, set_id binary, bands array<long>")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """id and its shingles, as the bytes of sorted 64-bit integers."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], _lists(sets)], names=["id", "shingles"])

    return docs.select("id", "text").mapInArrow(listed, "id long, shingles array<long>")


def _similar(common: pd.Series, sizes: pd.Series, percent: int) -> pd.Series:
    return 100 * common >= percent * (sizes - common)


def _links_in_block(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between documents of different components: for each document, one to every component it is near."""
    rows = rows.drop_duplicates("id").sort_values("id")
    sizes = np.array([len(s) for s in rows["shingles"]])
    flat = np.concatenate(rows["shingles"].to_numpy())
    owner = np.repeat(np.arange(len(rows)), sizes)
    _, column, seen = np.unique(flat, return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(rows), len(rows)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((len(rows), COLUMNS), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    component = rows["component"].to_numpy()
    x, y = np.nonzero(near & (component[:, None] < component[None, :]))
    ids = rows["id"].to_numpy()
    links = pd.DataFrame({"a": ids[x], "b": ids[y], "of": component[x], "to": component[y]})
    return links.drop_duplicates(["of", "to"])[["a", "b"]]


def group_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Two documents are linked if the shingles they share are at least percent % of those that either has. Returns
    doc_id, n_shingles, component_id (the smallest doc_id of the group) and kept (whether it is that one), one
    row for each input row.

    Only doc_id and text are read; other columns may have any name. Documents without words, with null or empty
    text among them, have no shingles and are linked with nothing. Rows that repeat a doc_id are linked if
    their texts are. A row without doc_id is in no group: its component_id is null and it is kept. An empty
    table gives an empty result.

    Documents with equal sets are one from the start, so exact copies cost nothing further. Only documents that
    share a bucket have their full sets compared.
    """
    sketched = checkpointed(sketches(docs, shingle_words))
    named = sketched.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = named.groupBy("set_id").agg(F.min("doc_id").alias("id"))
    first = named.select("doc_id", "set_id", "bands").dropDuplicates(["doc_id"]).join(
        classes.select("id"), F.col("doc_id") == F.col("id"), "left_semi"
    )
    buckets = first.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    members = checkpointed(buckets.join(shared, "bucket"))

    # The centre of a bucket is the member that meets most others over all its buckets.
    meets = members.groupBy("id").agg(F.sum("size").alias("meets"))
    ranked = members.join(meets, "id").select("bucket", "id", F.struct("meets", F.bitwise_not("id").alias("order")).alias("rank"))
    centres = checkpointed(ranked.groupBy("bucket").agg(F.bitwise_not(F.max("rank")["order"]).alias("centre")))
    stars = members.join(centres, "bucket").where("id != centre").select("id", "centre").distinct()

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    sets = checkpointed(
        shingle_sets(texts.join(meets.select("id"), "id", "left_semi"), shingle_words).dropDuplicates(["id"])
    )
    centre_sets = sets.select(F.col("id").alias("centre"), F.col("shingles").alias("centre_shingles"))
    common = F.size(F.array_intersect("shingles", "centre_shingles"))
    either = F.size("shingles") + F.size("centre_shingles") - common
    links = checkpointed(
        stars.join(sets, "id")
        .join(centre_sets, "centre")
        .where(common * 100 >= either * percent)
        .select(F.col("id").alias("a"), F.col("centre").alias("b"))
    )
    links = checkpointed(links.unionAll(_links_beyond_stars(members, centres, sets, links, percent)))
    joined = connected_components(links)

    component = classes.join(joined, "id", "left").select(
        F.col("set_id").alias("of_set"), F.coalesce("component", "id").alias("component_id")
    )
    has_group = (F.col("set_id") == F.col("of_set")) & (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return sketched.join(checkpointed(component), has_group, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """id and rare: so many of each document's rarest shingles that similar documents share one.

    sets has id and shingles, one row for each document. A document that lacks more than 100 - percent % of another's shingles isn't
    similar to it, so similar ones share at least one among that many, whatever the order, if it is the same for
    all. Rarest first leaves the fewest to look at. Shingles are counted in a fixed number of slots, which can only
    overstate; a shingle whose slot was met once stands in one document alone and is left out.
    """
    slots = 1 << SLOT_BITS

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(slots, np.int64)
        for batch in batches:
            met += np.bincount(_slots(batch["shingles"].flatten()), minlength=slots)
        used = np.flatnonzero(met)
        for at in range(0, len(used), 1 << 16):
            part = used[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(met[part])], names=["slot", "met"])

    totals = sets.select("shingles").mapInArrow(counted, "slot long, met long").groupBy("slot").agg(F.sum("met").alias("met"))
    met = np.zeros(slots, np.uint32)
    # At most one row for each slot, however many documents there are.
    table = totals.where("met > 1").toArrow()
    met[table["slot"].to_numpy()] = np.minimum(table["met"].to_numpy(), 0xFFFFFFFF)
    shared = sets.sparkSession.sparkContext.broadcast(met)

    @F.arrow_udf("array<long>")
    def rarest(sets: pa.Array) -> pa.Array:
        found = []
        for listed in sets:
            shingles = listed.values.to_numpy()
            often = shared.value[_slots(listed.values)]
            first = np.lexsort((shingles, often))[: len(shingles) + 1 - -(-len(shingles) * percent // 100)]
            found.append(shingles[first[often[first] > 0]].view(np.uint64))
        return _lists(found)

    return sets.select("id", rarest("shingles").alias("rare"))


def _slots(shingles: pa.Array) -> np.ndarray:
    return (_mix(shingles.to_numpy(zero_copy_only=False).view(np.uint64)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _links_beyond_stars(
    members: DataFrame, centres: DataFrame, sets: DataFrame, links: DataFrame, percent: int
) -> DataFrame:
    """Links between documents that share a bucket but that the stars did not connect.

    The buckets around one component form a group. Texts from one template share buckets without being similar, so
    a group is first taken apart into families whose members share rare shingles; most documents are left alone
    then. The documents of a family are dealt into blocks, and each pair of blocks is compared in a task of its own.
    """
    known = connected_components(links)
    placed = checkpointed(
        members.select("id")
        .distinct()
        .join(known, "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )
    around = centres.join(placed, F.col("centre") == F.col("id")).select("bucket", F.col("component").alias("group"))
    grouped = checkpointed(members.join(around, "bucket").select("group", "id").distinct().join(placed, "id"))
    open_groups = grouped.where(F.col("component") != F.col("group")).select("group").distinct()
    candidates = grouped.join(open_groups, "group")

    rare = _rare_shingles(sets.join(candidates.select("id").distinct(), "id", "left_semi"), percent)
    # A document has a node in each of its groups. Should two nodes ever get one hash, their families are compared as one.
    nodes = checkpointed(
        candidates.join(rare, "id")
        .select("group", F.xxhash64("group", "id").alias("node"), F.explode("rare").alias("shingle"))
        .select("node", F.xxhash64("group", "shingle").alias("shingle"))
    )
    firsts = nodes.groupBy("shingle").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    families = connected_components(nodes.join(firsts, "shingle").select(F.col("node").alias("a"), F.col("first").alias("b")))
    related = checkpointed(
        candidates.withColumn("node", F.xxhash64("group", "id"))
        .join(families.select(F.col("id").alias("node"), F.col("component").alias("family")), "node")
        .join(sets.select("id", F.size("shingles").alias("n")), "id")
        .select("family", "id", "component", "n")
    )
    blocks = F.greatest(F.ceil(F.col("size") / BLOCK), F.least(F.col("size"), F.ceil(F.col("total") / BLOCK_SHINGLES)))
    open_families = (
        related.groupBy("family")
        .agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("total"), F.min("component").alias("a"), F.max("component").alias("b"))
        .where("a < b")
        .select("family", blocks.cast("int").alias("blocks"))
    )
    dealt = related.join(open_families, "family").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    pairs = dealt.withColumn("other", F.explode(others)).select(
        "family", "id", "component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")
    )

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        return _links_in_block(rows, percent)

    return pairs.join(sets, "id").groupBy("family", "x", "y").applyInPandas(compared, "a long, b long")


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """docs, with all their columns, without the documents that group_near_copies would not keep."""
    copies = group_near_copies(docs, shingle_words, percent).where(~F.col("kept"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"))
    return rows.join(copies.select(F.col("doc_id").alias("copy_id")), F.expr("row_id = copy_id"), "left_anti").select("row.*")

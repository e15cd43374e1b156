"""Removal of passages that stand more than once in a corpus, exact to the byte.

This is a radix sort of suffixes that stops at the threshold: only whether two suffixes share their first
min_bytes bytes (a window) matters, and groups of equal windows are the repeated passages. Each pass splits the
groups by a further digit and drops members that are alone. Digits are picked by content, not by place, so that
the first passes move one row for a stretch of windows instead of one for each:

1. the anchor, the piece of ANCHOR bytes with the smallest hash within the window. Neighbouring windows mostly
   share it; they form a stretch;
2. all that a stretch covers. Equal stretches are repeated as a whole;
3. the window itself, only for stretches that share an anchor with others but differ from all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.common import checkpointed, hash128, whole_text

#: Bytes of the piece that places a window.
ANCHOR = 40
#: Bytes of text worked on at once; a task holds some 200 bytes of numbers for each.
BLOCK = 1 << 18
#: Stretches compared at once in one task.
COMPARED_AT_ONCE = 5_000
#: An anchor with more stretches than this has its windows counted by a shuffle instead of within one task.
LARGEST_GROUP = 50_000

#: Rolling hashes are sums of byte numbers times powers of an odd base, modulo 2^64.
BASE = 0x9E3779B97F4A7C15
BYTE_NUMBERS = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
MIX = np.uint64(0xD6E8FEB86659FD93)
HIGH, LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)


@lru_cache(maxsize=8)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        factors = np.full(count, base, np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


class _Hashes:
    """Hashes of any stretches of some bytes; equal stretches have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(10, int(len(data)).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_NUMBERS[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        return (found ^ (found >> np.uint64(32))) * MIX


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts behind each other, and where each text ends; the first end is the first start, 0."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]


def find_stretches(data: np.ndarray, bounds: np.ndarray, window: int):
    """Stretches of neighbouring windows that share an anchor.

    Returns arrays of the text (its place between bounds), the first window's place in that text, the number of
    windows, and the hashes of the anchor and of all bytes covered.
    """
    found = []
    anchor = min(ANCHOR, window)
    pieces = window - anchor + 1
    for block in range(0, max(0, len(data) - window + 1), BLOCK):
        part = data[block : block + BLOCK + window - 1]
        hashes = _Hashes(part)
        places = np.arange(len(part) - anchor + 1)
        # The smallest hash of each window, by doubling; of equal hashes the first piece counts.
        smallest = (hashes.of(places, places + anchor) & HIGH) | places.astype(np.uint64)
        width = 1
        while width * 2 <= pieces:
            smallest = np.minimum(smallest[:-width], smallest[width:])
            width *= 2
        if width < pieces:
            smallest = np.minimum(smallest[: width - pieces], smallest[pieces - width :])
        anchors = (smallest & LOW).astype(np.int64)

        windows = np.arange(len(anchors)) + block
        text = np.searchsorted(bounds, windows, side="right") - 1
        inside = windows + window <= bounds[text + 1]
        new = np.ones(len(anchors), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(anchors))
        starts, ends = starts[inside[starts]], ends[inside[starts]]
        at = anchors[starts]
        covered = hashes.of(starts, ends + window - 1) + (at - starts).astype(np.uint64) * MIX
        found.append((text[starts], starts + block - bounds[text[starts]], ends - starts, hashes.of(at, at + anchor), covered))
    if not found:
        return (np.zeros(0, np.int64),) * 5
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _cut_up(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, starts, sizes, anchors, covered = find_stretches(*_flat(batch["text"]), window)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"].take(pa.array(text)),
                    pa.array(starts.astype(np.int32)),
                    pa.array(sizes.astype(np.int32)),
                    pa.array(anchors.view(np.int64)),
                    pa.array(covered.view(np.int64)),
                ],
                ["row", "start", "windows", "anchor", "covered"],
            )

    return cut


def _fetch_bytes(window: int):
    """The bytes that the listed stretches of each text cover."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = _flat(batch["text"])
            listed = batch["stretches"]
            text = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy(zero_copy_only=False))
            stretches = listed.flatten()
            starts = bounds[text] + stretches.field("start").to_numpy(zero_copy_only=False)
            ends = starts + stretches.field("windows").to_numpy(zero_copy_only=False) + window - 1
            pieces = pa.array([data[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())
            names = ["anchor", "covered", "members"]
            yield pa.RecordBatch.from_arrays([*map(stretches.field, names), pieces], [*names, "bytes"])

    return fetch


def _window_hashes(pieces: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of each piece, with the piece and the window's place in it."""
    data, bounds = _flat(pieces)
    counts = np.diff(bounds) - window + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = bounds[piece] + place
    return _Hashes(data).of(starts, starts + window), piece, place


def _compare(window: int):
    """Repeated windows of stretches that arrive in the order of their anchors."""

    def compared(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        anchors = rows["anchor"].to_numpy().view(np.uint64)
        hashes, piece, place = _window_hashes(rows["bytes"].chunk(0), window)
        _, which, count = np.unique(hashes + anchors[piece] * MIX, return_inverse=True, return_counts=True)
        again = count[which] > 1
        piece, place = piece[again], place[again]
        first = np.flatnonzero(np.diff(piece, prepend=-1))
        last = np.append(first[1:], len(piece)) - 1 if len(first) else first
        kept = rows.select(["anchor", "covered"]).take(pa.array(piece[first]))
        found = [pa.array(place[edge].astype(np.int32)) for edge in (first, last)]
        return pa.RecordBatch.from_arrays(
            [*(kept[name].combine_chunks() for name in kept.column_names), *found], ["anchor", "covered", "first", "last"]
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            for at in range(0, len(batch), COMPARED_AT_ONCE):
                rows = pa.Table.from_batches([batch.slice(at, COMPARED_AT_ONCE)])
                waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
                # The last anchor may have more stretches in the next rows.
                whole = int(np.searchsorted(waiting["anchor"].to_numpy(), waiting["anchor"][-1].as_py()))
                if whole:
                    yield compared(waiting.slice(0, whole))
                    waiting = waiting.slice(whole)
        if waiting is not None and len(waiting):
            yield compared(waiting)

    return compare


def _list_windows(window: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), COMPARED_AT_ONCE):
                rows = batch.slice(at, COMPARED_AT_ONCE)
                hashes, piece, place = _window_hashes(rows["bytes"], window)
                repeated = [rows[name].take(pa.array(piece)) for name in ("anchor", "covered")]
                found = [pa.array(place.astype(np.int32)), pa.array(hashes.view(np.int64))]
                yield pa.RecordBatch.from_arrays([*repeated, *found], ["anchor", "covered", "place", "window"])

    return windows


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the listed spans out of each text."""
    for batch in batches:
        results = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            kept, at, removed, runs = [], 0, 0, 0
            end = None
            for span in sorted((s["start"], s["end"]) for s in spans or ()):
                if end is None or span[0] > end:
                    kept.append(text[at : span[0]])
                    runs += 1
                    at = end = span[0]
                if span[1] > end:
                    removed += span[1] - end
                    at = end = span[1]
            kept.append(text[at:])
            results.append((b"".join(kept), len(text), removed, runs))
        columns = list(zip(*results, strict=True)) or [()] * 4
        kept = [pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *kept], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def drop_repeated_passages(docs: DataFrame, min_bytes: int = 200, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Remove each byte that a string of min_bytes bytes covers which also starts anywhere else in the corpus.

    Texts are taken as UTF-8 bytes, and strings never cross documents. All occurrences go, the first one too, and
    strings are judged on the texts as given. Returns doc_id, kept (binary: the bytes that stay, in order),
    n_bytes (before), n_removed and n_spans (runs of removed bytes), one row for each input row.

    Only doc_id and text are read; other columns may have any name. Null counts as empty; texts shorter than
    min_bytes stay whole. Rows that repeat a doc_id, or have none, count as documents of their own, so two equal
    rows repeat each other. Very long texts are cut into blocks whose windows overlap. An empty table gives an
    empty result.

    A passage that many documents share is counted with sums in each task, or, where its surroundings differ, by
    one of them for each kind of surroundings. No task takes in all rows of an anchor with more than
    largest_group stretches: their windows are then counted by a shuffle of hashes.
    """
    texts = docs.select("doc_id", F.encode(whole_text(F.col("text")), "UTF-8").alias("text"))
    texts = texts.select(hash128(F.struct("doc_id", "text")).alias("row"), "doc_id", "text")
    row = "row struct<a: long, b: long>"

    stretches = texts.mapInArrow(_cut_up(min_bytes), f"{row}, start int, windows int, anchor long, covered long")
    # Stored, so that the join below has two shuffled sides and can split the stretches of a very common anchor.
    shared = checkpointed(
        stretches.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("members"), F.min("covered").alias("low"), F.max("covered").alias("high"))
        .where(F.col("members") > 1)
    )
    matched = checkpointed(
        stretches.join(shared, "anchor").select(
            *("row", "start", "windows", "anchor", "covered", "members"), (F.col("low") == F.col("high")).alias("alike")
        )
    )
    whole = matched.where("alike").select("row", "start", F.lit(0).alias("first"), (F.col("windows") - 1).alias("last"))

    # One stretch stands for all equal ones. It is fetched to be compared with others of its anchor.
    mixed = matched.where("NOT alike")
    place = F.struct("row", "start", "windows")
    kinds = mixed.groupBy("anchor", "covered").agg(
        F.min(place).alias("place"), F.count(F.lit(1)).alias("copies"), F.first("members").alias("members")
    )
    listed = kinds.groupBy(F.col("place.row").alias("row")).agg(
        F.collect_list(F.struct("place.start", "place.windows", "anchor", "covered", "members")).alias("stretches")
    )
    fetched = texts.join(listed, "row").mapInArrow(
        _fetch_bytes(min_bytes), "anchor long, covered long, members long, bytes binary"
    )
    edges = "anchor long, covered long, first int, last int"
    few = fetched.where(F.col("members") <= largest_group).repartition("anchor").sortWithinPartitions("anchor")
    many = fetched.where(F.col("members") > largest_group).mapInArrow(
        _list_windows(min_bytes), "anchor long, covered long, place int, window long"
    )
    again = many.groupBy("anchor", "window").count().where(F.col("count") > 1)
    counted = many.join(again, ["anchor", "window"]).groupBy("anchor", "covered")
    partly = few.mapInArrow(_compare(min_bytes), edges).unionAll(
        counted.agg(F.min("place").alias("first"), F.max("place").alias("last"))
    )
    copied = kinds.where(F.col("copies") > 1).select(
        "anchor", "covered", F.lit(0).alias("first"), (F.col("place.windows") - 1).alias("last")
    )
    known = partly.unionAll(copied).groupBy("anchor", "covered").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    # Dealt out anew, since Spark splits a very common key only where both sides of a join come from a shuffle of their own.
    known = known.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    differing = mixed.join(known, ["anchor", "covered"]).select("row", "start", "first", "last")

    start = F.col("start") + F.col("first")
    spans = whole.unionAll(differing).groupBy("row").agg(
        F.collect_list(F.struct(start.alias("start"), (F.col("start") + F.col("last") + min_bytes).alias("end"))).alias("spans")
    )
    return texts.join(spans, "row", "left").mapInArrow(
        _remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )

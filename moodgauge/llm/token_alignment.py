"""How the tokens of two tokenizers correspond, text by text and over a whole corpus.

Both tokenizers cut the same bytes. Places where both end a token divide a text into groups that correspond as a
whole. They are found by divide and conquer: a bisect looks for a shared end near the middle, then both halves
are searched in the same way; a stretch without one is a group. All texts of a batch are divided side by side.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.llm.common import checkpointed, shared_dir

#: Bytes of text aligned at once; a longer text is aligned alone.
BATCH = 1 << 20
#: Pieces that byte-level BPE encodes apart: English endings, letters, numbers and other signs, each with a space
#: before it, and white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Most linked pairs of token ids, of about 20 bytes each, that are sent to every executor.
MOST_BROADCAST = 4_000_000


def _bytes_of_signs() -> dict[str, int]:
    """The byte that each printable sign stands for: itself where printable, else in order from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {chr(byte if byte in printable else next(others)): byte for byte in range(256)}


class Aligner:
    """Aligns a byte-level BPE (a JSON file's text) with a sentencepiece model (a file's bytes)."""

    def __init__(self, byte_level: str, pieces: bytes):
        parsed = json.loads(byte_level)
        signs = _bytes_of_signs()
        special = {token["content"] for token in parsed["added_tokens"]}
        vocabulary = {t: i for t, i in parsed["model"]["vocab"].items() if t not in special}
        ranks = {bytes(map(signs.__getitem__, token)): i for token, i in vocabulary.items()}
        self.sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes_a[list(ranks.values())] = list(map(len, ranks))
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

        self.model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.spelled_b = [self._piece_bytes(i) for i in range(self.model.get_piece_size())]
        self.sizes_b = np.array(list(map(len, self.spelled_b)))
        # Each id with what can follow it in a written group.
        self.written = [f"{i}{sign}" for sign in ",|;" for i in range(max(len(self.sizes_a), len(self.sizes_b)))]

    def _piece_bytes(self, token: int) -> bytes:
        piece = self.model.id_to_piece(token)
        return bytes([int(piece[1:-1], 16)]) if self.model.is_byte(token) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, list[int]]]:
        """Token ids of both tokenizers; none where they don't spell the text with a space before it."""
        encoded = []
        for text, b in zip(texts, self.model.encode(texts, num_threads=1), strict=True):
            # Byte-level BPE spells every text.
            spelled = text and b"".join(map(self.spelled_b.__getitem__, b)) == b" " + text.encode()
            encoded.append((self.encoding.encode_to_numpy(f" {text}"), b) if spelled else ((), ()))
        return encoded

    def align(self, texts: list[str]) -> dict[str, list | np.ndarray]:
        """Counts, written groups and links of each text; see align_tokens."""
        encoded = self.encode(texts)
        counts_a, counts_b = (np.array([len(ids[side]) for ids in encoded]) for side in (0, 1))
        a, b = (np.concatenate([np.asarray(ids[side], np.int64) for ids in encoded]) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        last_a, last_b = np.cumsum(counts_a), np.cumsum(counts_b)
        full = counts_a > 0
        shared = shared_ends(ends_a, ends_b, (last_a - counts_a)[full], last_a[full] - 1)

        # Where each group ends among the tokens of A and of B, and the group of each token.
        until_a = np.flatnonzero(shared) + 1
        until_b = np.searchsorted(ends_b, ends_a[until_a - 1]) + 1
        group_a, group_b = (np.repeat(np.arange(len(u)), np.diff(u, prepend=0)) for u in (until_a, until_b))
        n_groups = np.diff(np.searchsorted(until_a, last_a, side="right"), prepend=0)

        # In writing, A's tokens of a group come before B's.
        signs = len(self.written) // 3
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.append(0, until_b)[group_a]] = a + signs * shared
        closing = np.zeros(len(b), np.int64)
        closing[until_b - 1] = 2
        written[np.arange(len(b)) + until_a[group_b]] = b + signs * closing
        codes, until = written.tolist(), last_a + last_b
        groups = ["".join(map(self.written.__getitem__, codes[i:j]))[:-1] for i, j in zip([0, *until], until)]

        # Each token of A is linked with all tokens of B from the one at its first byte to the one at its last.
        first = np.searchsorted(ends_b, np.append(0, ends_a[:-1]), side="right") if len(a) else a
        links = np.searchsorted(ends_b, ends_a) - first + 1
        token = np.repeat(np.arange(len(a)), links)
        other = first[token] + np.arange(len(token)) - np.repeat(np.cumsum(links) - links, links)
        text = np.repeat(np.arange(len(texts)), counts_a)[token]
        pairs = len(self.sizes_a) * len(self.sizes_b)
        distinct, times = np.unique(text * pairs + a[token] * len(self.sizes_b) + b[other], return_counts=True)
        id_a, id_b = np.divmod(distinct % pairs, len(self.sizes_b))
        return {
            "n_a": counts_a,
            "n_b": counts_b,
            "n_groups": n_groups,
            "n_links": np.bincount(text, minlength=len(texts)),
            "groups": groups,
            "offsets": np.searchsorted(distinct, np.arange(len(texts) + 1) * pairs),
            "pairs": id_a << 32 | id_b,
            "times": times.astype(np.int32),
        }


def shared_ends(ends_a: np.ndarray, ends_b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of the ends of A are ends of B too.

    Ends ascend. The stretches first to last (places in ends_a) are searched side by side; their last ends are
    shared.
    """
    shared = np.zeros(len(ends_a), bool)
    shared[last] = True
    low, high = first, last
    while len(low):
        found = _near_middle(ends_a, ends_b, low, high)
        cut = found >= 0
        low, high, found = low[cut], high[cut], found[cut]
        shared[found] = True
        low, high = np.stack([low, found + 1], 1).ravel(), np.stack([found, high], 1).ravel()
    return shared


def _near_middle(ends_a: np.ndarray, ends_b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The shared end nearest to the middle of each stretch low to high (exclusive), or -1."""
    found = np.full(len(low), -1)
    searching, step = np.flatnonzero(low < high), 0
    middle = (low + high) // 2
    while len(searching):
        for place in (middle[searching] + step, middle[searching] - step):
            inside = (place >= low[searching]) & (place < high[searching])
            which, place = searching[inside], place[inside]
            hit = ends_b[np.searchsorted(ends_b, ends_a[place])] == ends_a[place]
            found[which[hit]] = place[hit]
        step += 1
        further = (middle[searching] + step < high[searching]) | (middle[searching] - step >= low[searching])
        searching = searching[further & (found[searching] < 0)]
    return found


@lru_cache(maxsize=1)
def _load(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _batches(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Places that cut texts into batches of about BATCH characters."""
    start, size = 0, 0
    for place, text in enumerate(texts):
        if size and size + len(text) > BATCH:
            yield start, place
            start, size = place, 0
        size += len(text)
    yield start, len(texts)


def align_tokens(docs: DataFrame, byte_level_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """Encode each text with two tokenizers and align the tokens.

    A is a byte-level BPE, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names, and B a
    sentencepiece model, piece_bpe_32k.model. Both see the text with a space before it, without special tokens.
    Returns, one row for each input row,

    - doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens that share a byte);
    - groups: the ids of each group as `a1,a2|b1`, joined by `;`;
    - pairs and times: the distinct linked pairs of ids, A's in the upper and B's in the lower 32 bits, and how often
      each is linked in the text.

    Only doc_id and text are read; other columns may have any name. Null and empty texts have no tokens, and
    neither have texts that one of the tokenizers doesn't spell out in full, such as by normalising signs. Rows
    that repeat a doc_id each have their own result. A very long text is aligned by itself, in memory that grows
    with it. An empty table gives an empty result.
    """
    context = docs.sparkSession.sparkContext
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level_path or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = context.broadcast(file.read())
    with open(pieces_path or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = context.broadcast(file.read())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _load(byte_level.value, pieces.value)
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            for start, end in _batches(texts):
                found = aligner.align(texts[start:end])
                offsets = pa.array(found.pop("offsets").astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(found.pop(name))) for name in ("pairs", "times")]
                columns = [batch["doc_id"].slice(start, end - start), *map(pa.array, found.values()), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *found, "pairs", "times"])

    counts = "n_a long, n_b long, n_groups long, n_links long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        align, f"doc_id long, {counts}, groups string, pairs array<long>, times array<int>"
    )


def score_links(aligned: DataFrame, most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """How common each text's links are in the whole corpus.

    A pair's count is the number of texts that link it. Returns aligned (see align_tokens) with n_best, the links
    whose count is the highest of all pairs with their A id, ties included, and count_sum, the counts summed over
    all links, instead of pairs and times. Texts without links get zeros.

    The table of pairs grows slowly, with the kinds of links and not with the texts. It is sent to all executors
    if it has at most most_broadcast rows, and joined by a shuffle otherwise.
    """
    spark = aligned.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/aligned-{uuid.uuid4().hex}"
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    texts = spark.read.parquet(path)

    counted = texts.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("texts"))
    highest = F.max("texts").over(Window.partitionBy(F.shiftright("pair", 32)))
    counted = checkpointed(counted.select("pair", "texts", (F.col("texts") == highest).alias("best")))
    if counted.count() <= most_broadcast:
        counted = F.broadcast(counted)
    links = texts.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    sums = links.join(counted, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("texts")).alias("count_sum")
    )
    zero = {name: F.coalesce(name, F.lit(0)).cast("long") for name in ("n_best", "count_sum")}
    return texts.join(sums, "row", "left").drop("row", "pairs", "times").withColumns(zero)

"""Byte-pair encoding of whole texts without replaying merges, and decoding through an offset table.

The encoder takes the longest vocabulary entry at each place (found by an Aho-Corasick automaton) and steps
back where two neighbours could not stand side by side after all merges. A table of compatible pairs answers
that question, so the work grows linearly with the text.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections import defaultdict
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Marks a vocabulary entry that ends a word.
WORD_END = "</w>"
#: Pieces that are encoded apart: English endings, runs of letters, single digits, runs of other signs.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: A last character is moved up by this much, which makes it a symbol of its own.
LAST = 0x1000
#: Encoded pieces that a Python process keeps; of a full store, the half that was used longest ago goes.
REMEMBERED_PIECES = 600_000
#: Time of a merge that does not happen.
NEVER = float("inf")
#: Tokens decoded at once.
DECODED_AT_ONCE = 1 << 16


def _byte_signs() -> list[str]:
    """The printable sign that stands for each byte: itself where printable, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class WordPieces:
    """Encoder and decoder for one vocabulary file of the tokenizers library (BPE with word ends)."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        vocabulary = parsed["model"]["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parsed["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.signs = dict(enumerate(_byte_signs()))
        self.last = {sign: chr(ord(sign) + LAST) for sign in self.signs.values()}

        # Merges are numbered in the order in which they apply; parts[t] are the halves that make token t.
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made_at: dict[int, int] = defaultdict(lambda: -1)
        for rank, (left, right) in enumerate(pairs):
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.merge_rank[pair] = rank
            if token not in self.parts:
                self.parts[token], self.made_at[token] = pair, rank

        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.length: dict[int, int] = {}
        self.shorter: dict[int, int | None] = {}
        self.automaton = ahocorasick.Automaton()
        by_symbols = {}
        for entry, token in vocabulary.items():
            if token not in self.parts or not self._merges_across(*self.parts[token], before=self.made_at[token]):
                body = entry.removesuffix(WORD_END)
                symbols = body if body == entry else body[:-1] + self.last[body[-1]]
                by_symbols[symbols] = token
                self.length[token] = len(symbols)
                self.automaton.add_word(symbols, token)
        self.automaton.make_automaton()
        for symbols, token in by_symbols.items():
            prefixes = (by_symbols.get(symbols[:n]) for n in range(len(symbols) - 1, 0, -1))
            self.shorter[token] = next((p for p in prefixes if p is not None), None)

        self.compatible: dict[tuple[int, int], bool] = {}
        self.pieces = _Remembered(self._ids_of_piece)
        self._lay_out({**vocabulary, **self.special})

    def _lay_out(self, entries: dict[str, int]) -> None:
        """The offset table: all entries in one buffer, each behind a space; token t is at starts[t]:starts[t + 1]."""
        spelled = [b""] * (max(entries.values()) + 1)
        for entry, token in entries.items():
            spelled[token] = b" " + entry.encode()
        self.buffer = np.frombuffer(b"".join(spelled), np.uint8)
        self.starts = np.concatenate([[0], np.cumsum([len(s) for s in spelled])])

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one edge (0 left, 1 right) of token while it grew, and when each was used up."""
        found = self.edges.get((token, side))
        if found is None:
            found = self.edges[token, side] = [(token, NEVER)]
            if token in self.parts:
                (half, _), *rest = self._edge(self.parts[token][side], side)
                found += [(half, self.made_at[token]), *rest]
        return found

    def _merges_across(self, left: int, right: int, before: float = NEVER) -> bool:
        """Whether some merge over the border of two neighbours applies before both have grown to full size.

        Of equal merges the leftmost applies first: one inside left precedes one across, one inside right doesn't.
        """
        right_edge, merge_rank = self._edge(right, 0), self.merge_rank.get
        for a, a_used_up in self._edge(left, 1):
            for b, b_used_up in right_edge:
                rank = merge_rank((a, b))
                if rank is not None and rank < before and rank < a_used_up and rank <= b_used_up:
                    return True
        return False

    def _fits(self, left: int, right: int) -> bool:
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= 10 * REMEMBERED_PIECES:
                self.compatible.clear()
            known = self.compatible[left, right] = not self._merges_across(left, right)
        return known

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece, which counts as one word."""
        signs = piece.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.signs)
        symbols = signs[:-1] + self.last[signs[-1]]
        # Most words are just the longest matches one after another.
        tokens = [token for _, token in self.automaton.iter_long(symbols)]
        compatible = self.compatible
        for n, pair in enumerate(zip(tokens, tokens[1:]), 1):
            if not (compatible[pair] if pair in compatible else self._fits(*pair)):
                return self._encode_stepping_back(symbols, tokens[:n], tokens[n])
        return tokens

    def _encode_stepping_back(self, symbols: str, tokens: list[int], token: int) -> list[int]:
        """Go on from tokens that fit each other and one that doesn't fit the last of them.

        Where no match fits its neighbour, the token before is given up for a shorter one.
        """
        length, shorter, match = self.length, self.shorter, self.automaton.iter_long
        size = len(symbols)
        closed = set()
        at = sum(map(length.__getitem__, tokens))
        while True:
            end = at + length[token]
            if end not in closed and (not tokens or self._fits(tokens[-1], token)):
                tokens.append(token)
                if end == size:
                    return tokens
                at = end
                token = next(match(symbols, at))[1]
            elif shorter[token] is not None:
                token = shorter[token]
            else:
                closed.add(at)
                token = tokens.pop()
                at -= length[token]

    def _ids_of_piece(self, piece: str) -> bytes:
        return array("i", self.encode_piece(piece)).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; no special tokens are added, but those that are spelled out count."""
        found: list[bytes] = []
        at = 0
        for match in [*self.special_pattern.finditer(text), None]:
            # Letters are lower-cased one by one, so a capital sigma never takes its word-final form.
            plain = unicodedata.normalize("NFC", text[at : match.start() if match else len(text)])
            found += map(self.pieces.__getitem__, PIECES.findall(plain.replace("Σ", "σ").lower()))
            if match:
                found.append(array("i", [self.special[match[0]]]).tobytes())
                at = match.end()
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The vocabulary entries of the ids, joined by one space, in UTF-8."""
        found = []
        for at in range(0, len(ids), DECODED_AT_ONCE):
            part = ids[at : at + DECODED_AT_ONCE]
            starts, sizes = self.starts[part], self.starts[part + 1] - self.starts[part]
            ends = np.cumsum(sizes)
            found.append(self.buffer[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1])].tobytes())
        return b"".join(found)[1:]


class _Remembered(dict):
    """Results of a function by argument, computed when first asked for; bounded in number."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES // 2:
            self.older = dict(self)
            self.clear()
        found = self.older.get(piece)
        if found is None:
            found = self.compute(piece)
        if len(piece) < 100:
            self[piece] = found
        return found


@lru_cache(maxsize=2)
def load(definition: str) -> WordPieces:
    """The encoder for a vocabulary file's text; each Python process builds it once."""
    return WordPieces(definition)


def read_definition(path: str | None = None) -> str:
    """Text of the vocabulary file; by default word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_ids(spark: SparkSession, text: Column, path: str | None = None) -> Column:
    """Token ids (array of int) of each whole text. Null and empty texts, and white space alone, have none.

    The vocabulary file is read where this is called and sent to each executor once; it has a fixed size.
    """
    definition = spark.sparkContext.broadcast(read_definition(path))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        pieces = load(definition.value)
        found = [pieces.encode(text or "") for text in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([*found, np.empty(0, np.int32)]))

    return encode(text)


def decoded_text(spark: SparkSession, ids: Column, path: str | None = None) -> Column:
    """The text that token ids spell: vocabulary entries joined by one space. Null and empty lists give ''."""
    definition = spark.sparkContext.broadcast(read_definition(path))

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        pieces = load(definition.value)
        flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lists.value_lengths().fill_null(0))
        found = [pieces.decode(flat[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.StringArray.from_buffers(len(found), pa.py_buffer(offsets), pa.py_buffer(b"".join(found)))

    return decode(ids)

"""Token alignment against a walk along both tokenizers' tokens, one text at a time."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from moodgauge.llm.token_alignment import align_tokens, score_links, shared_ends

TEXTS = [
    "The quick brown fox, 12345 times.",
    "Élan vital \U0001f600\U0001f600 unusualwordsthathavenospace",
    "  spaces\n\n\tand\r\n lines  ",
    "<s> special </s> <|endoftext|>",
    "▁ is not a space",
    "a" * 3_000,
    "The quick brown fox",
    "",
    None,
]


def walk(spelled_a, spelled_b):
    """Groups and links as places of tokens, found by stepping to the next end of either tokenizer."""
    i = j = 0
    end_a, end_b = len(spelled_a[0]), len(spelled_b[0])
    groups, links, group = [], [], ([0], [0])
    while True:
        links.append((i, j))
        if end_a == end_b:
            groups.append(group)
            i, j = i + 1, j + 1
            if i == len(spelled_a):
                return groups, links
            group = ([i], [j])
            end_a, end_b = end_a + len(spelled_a[i]), end_b + len(spelled_b[j])
        elif end_a < end_b:
            i += 1
            end_a += len(spelled_a[i])
            group[0].append(i)
        else:
            j += 1
            end_b += len(spelled_b[j])
            group[1].append(j)


def test_alignment_matches_a_walk_along_the_tokens(documents):
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")

    def bytes_b(i):
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    expected, texts_with = {}, Counter()
    for doc, text in enumerate(TEXTS):
        a, b = ([], []) if not text else (byte_level.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text))
        if b"".join(map(bytes_b, b)) != f" {text}".encode():
            a = b = []
        # Each sign of a byte-level token stands for one byte.
        groups, links = walk([byte_level.id_to_token(i) for i in a], list(map(bytes_b, b))) if a else ([], [])
        written = ";".join("|".join(",".join(str(ids[k]) for k in side) for ids, side in zip((a, b), g)) for g in groups)
        links = [(a[i], b[j]) for i, j in links]
        texts_with.update(set(links))
        expected[doc] = (len(a), len(b), written, links)
    best = defaultdict(int)
    for (a, _), count in texts_with.items():
        best[a] = max(best[a], count)

    aligned = align_tokens(documents(enumerate(TEXTS)))
    for most_broadcast in (10**6, 0):
        for r in score_links(aligned, most_broadcast).collect():
            n_a, n_b, written, links = expected[r["doc_id"]]
            assert (r["n_a"], r["n_b"], r["groups"], r["n_links"]) == (n_a, n_b, written, len(links))
            assert r["n_groups"] == (written.count(";") + 1 if written else 0)
            assert r["count_sum"] == sum(texts_with[link] for link in links)
            assert r["n_best"] == sum(texts_with[link] == best[link[0]] for link in links)
    assert expected[4][0] == 0 and expected[0][0] > 0


@pytest.mark.parametrize("seed", range(20))
def test_shared_ends_are_all_found(seed):
    draw = np.random.default_rng(seed)
    a, b = (np.append(np.unique(draw.integers(1, 300, draw.integers(0, 90))), 300) for _ in range(2))
    found = shared_ends(a, b, np.array([0]), np.array([len(a) - 1]))
    assert a[found].tolist() == np.intersect1d(a, b).tolist()


def test_odd_rows_have_a_result(odd, empty):
    assert score_links(align_tokens(empty)).count() == 0
    assert score_links(align_tokens(odd)).count() == odd.count()

"""The encoder against the tokenizers library, on made-up and random texts."""

import os
import random

import pytest
import tokenizers
from pyspark.sql import functions as F

from moodgauge.llm.word_pieces import decoded_text, load, read_definition, token_ids


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def random_texts(seed, count):
    draw = random.Random(seed)
    signs = [*map(chr, range(0x250)), *"ΑΣσς̧́​ 　Åﬁ가각한\U0001f600", "<|endoftext|>", "<|start", "'ll", "ing", "the "]
    return ["".join(draw.choices(signs, k=draw.randint(0, 50))) for _ in range(count)]


def test_ids_and_decoded_text_equal_the_library(library):
    pieces = load(read_definition())
    texts = random_texts(1, 3000) + ["a" * 5000, "ab" * 999 + "é", "ΑΣ ΑΣΑ", "Don't I'LL we've!!", "anthropomorphisation 1234567"]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        ids = pieces.encode(text)
        assert ids.tolist() == expected, text
        assert pieces.decode(ids).decode() == library.decode(expected, skip_special_tokens=False)


def test_columns(spark, odd, empty, library):
    def run(table):
        encoded = table.select("text", token_ids(spark, F.col("text")).alias("ids"))
        return encoded.withColumn("decoded", decoded_text(spark, F.col("ids"))).collect()

    assert run(empty) == []
    for row in run(odd):
        expected = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == expected
        assert row["decoded"] == library.decode(expected, skip_special_tokens=False)

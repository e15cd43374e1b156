"""The source mix against its targets, and fingerprints against their laws, on small made-up texts."""

import hashlib
import random

from pyspark.sql import functions as F

from moodgauge.llm.fingerprints import compare_with_edits, fingerprint
from moodgauge.llm.source_mix import mix_documents, queue_documents


def targets(sizes):
    """Shares by weight 1, 2, 3 in turn, at most three times a source; what is over is shared again."""
    left, open_sources, found = sum(sizes.values()), dict(zip(sorted(sizes), [1, 2, 3] * len(sizes), strict=False)), {}
    while open_sources:
        unit = left / sum(open_sources.values())
        full = [s for s, w in open_sources.items() if w * unit > 3 * sizes[s]]
        if not full:
            return found | {s: w * unit for s, w in open_sources.items()}
        for s in full:
            found[s] = 3 * sizes[s]
            left -= found[s]
            del open_sources[s]
    return found


def test_sources_reach_their_targets(documents):
    draw = random.Random(8)
    table = None
    sizes = {}
    for source, count in (("a", 300), ("b", 100), ("c", 12), ("d", 60)):
        rows = [(len(sizes) * 1000 + i, " ".join(["w"] * draw.randint(0, 40))) for i in range(count)]
        sizes[source] = sum(len(text.split()) for _, text in rows)
        part = documents(rows, source)
        table = part if table is None else table.unionAll(part)
    docs, taken = queue_documents(table)
    expected = targets(sizes)
    assert {r["source"]: round(r["target"], 3) for r in docs.collect()} == {s: round(t, 3) for s, t in expected.items()}
    words = taken.join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.sum("words").alias("words"))
    for row in words.collect():
        assert abs(row["words"] - expected[row["source"]]) <= 1
    assert taken.groupBy("doc_id").agg(F.sum("words").alias("w"), F.max("size").alias("s")).where("w > 3 * s").isEmpty()
    assert sorted(taken.collect()) == sorted(queue_documents(table)[1].collect())


def test_mix_of_odd_and_empty_tables(odd, empty):
    assert mix_documents(empty).count() == 0
    docs, _ = queue_documents(odd)
    assert docs.count() == odd.count()
    assert mix_documents(odd).columns == odd.columns


def test_fingerprints_ignore_order_and_add_up(documents):
    texts = ["a b c\nd e\nf", "f\na b c\nd e", "a b c\nd e", "f", "a b c\nd e\ng"]
    rows = fingerprint(documents(enumerate(texts)).select("doc_id", "text"), "doc_id").collect()
    digest = {r["doc_id"]: [int(r["digest"][i : i + 8], 16) for i in range(0, 128, 8)] for r in rows}
    sketch = {r["doc_id"]: r["sketch"] for r in rows}
    assert digest[0] == digest[1] and sketch[0] == sketch[1]
    assert digest[0] != digest[4]
    assert [(x + y) % 2**32 for x, y in zip(digest[2], digest[3], strict=True)] == digest[0]
    assert [x + y for x, y in zip(sketch[2], sketch[3], strict=True)] == sketch[0]


def test_edited_texts_take_their_end_from_the_next_document(documents):
    draw = random.Random(6)
    rows = [(i * 7, " ".join(f"w{draw.randrange(5000)}" for _ in range(draw.randint(0, 300)))) for i in range(60)]
    found = {r["doc_id"]: r for r in compare_with_edits(documents(rows)).collect()}
    order = sorted(rows, reverse=True)
    for n, (i, text) in enumerate(order):
        following = order[(n + 1) % len(order)][1]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    long = [r for r in found.values() if r["n_chars"] > 600]
    assert sum(r["near_edited"] > r["near_next"] for r in long) > 0.95 * len(long)


def test_a_long_text_of_one_phrase_is_like_its_edited_self(documents):
    rows = [(2, "same " * 40_000), (1, " ".join(f"w{n}" for n in range(20_000)))]
    found = {r["doc_id"]: r for r in compare_with_edits(documents(rows)).collect()}
    assert max(map(abs, found[2]["sketch"])) > 39_000
    assert found[2]["near_edited"] > 0.7


def test_fingerprints_of_odd_and_empty_tables(odd, empty):
    assert compare_with_edits(empty).count() == 0
    found = compare_with_edits(odd)
    assert found.count() == odd.count()
    assert found.where("near_edited NOT BETWEEN 0 AND 1 OR near_next NOT BETWEEN 0 AND 1").isEmpty()

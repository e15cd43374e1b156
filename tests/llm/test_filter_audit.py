"""The filter audit against counting each order by hand, on small made-up texts."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from moodgauge.llm.filter_audit import audit_filters, failed_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(rows):
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    failed = []
    for i, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        checks = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < i,
        }
        failed.append({name for name, fails in checks.items() if fails})
    return failed


def test_audit_matches_counting_by_hand(spark):
    draw = random.Random(5)
    texts = [
        " ".join(draw.choices([f"{w}{n}" for n in range(draw.choice([30, 3000]))], k=draw.choice([5, 99, 100, 150])))
        for w in ["x", "WORD", "#", "y", "Zz"] * 6
    ]
    rows = [(i, draw.choice([*texts, None, ""]), draw.choice(["en", "de", None])) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("digest", F.lit("x"))
    labels = {i: (draw.randint(0, 1), draw.randint(0, 1)) for i in range(0, 150, 2)}
    table = spark.createDataFrame([(i, *label) for i, label in labels.items()], "doc_id long, quality int, toxic int")

    failed = failures(rows)
    assert {r["doc_id"]: set(r["failed"]) for r in failed_filters(docs).collect()} == dict(enumerate(failed))
    found = {(r["part"], r["filter_order"], r["step"]): r for r in audit_filters(docs, table).collect()}
    assert len(found) == 3 * 120 * 5
    for part in ("en", "de", ""):
        members = [(fails, labels.get(i, (0, 0))) for (i, _, lang), fails in zip(rows, failed) if (lang or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                removed = [m for m in left if name in m[0]]
                left = [m for m in left if name not in m[0]]
                shares[name] += len(removed)
                row = found[part, "".join(order), step]
                assert (row["kept"], row["removed"]) == (len(left), len(removed))
                assert row["redundant"] == sum(name in m[0] for m in members) - len(removed)
                assert row["unique_fails"] == sum(m[0] == {name} for m in members)
                assert (row["good_lost"], row["toxic_lost"]) == tuple(sum(m[1][k] for m in removed) for k in (0, 1))
        for (of, order, step), row in found.items():
            assert of != part or row["shapley"] == shares[order[step - 1]]


def test_odd_rows_fail_as_stated(odd, empty):
    assert failed_filters(empty).count() == 0
    rows = failed_filters(odd).collect()
    assert len(rows) == odd.count()
    assert sum("E" in r["failed"] for r in rows) == 2  # the empty text and the second 'one'
    assert not any("E" in r["failed"] for r in rows if r["doc_id"] is None)

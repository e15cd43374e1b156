"""Exact copies, near copies and shared lines against brute force, on small made-up texts."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from moodgauge.llm import near_copies
from moodgauge.llm.components import connected_components
from moodgauge.llm.exact_copies import drop_copies, group_copies
from moodgauge.llm.near_copies import drop_near_copies, group_near_copies
from moodgauge.llm.repeated_lines import drop_repeated_lines

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def made_up(count, seed, words=60):
    """Texts of which many are copies of each other with a few words changed, and some with other spacing."""
    draw = random.Random(seed)
    vocabulary = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    texts = []
    for _ in range(count):
        if texts and draw.random() < 0.7:
            new = SPACE.sub(" ", draw.choice(texts[-40:])).split(" ")
            for _ in range(draw.choice([0, 0, 1, 2, 4])):
                new[draw.randrange(len(new))] = draw.choice(vocabulary)
        else:
            new = draw.choices(vocabulary, k=draw.choice([1, 3, words, words * 4]))
        texts.append(draw.choice([" ", " ", "\n", " \t"]).join(new))
    return list(enumerate(texts))


def test_exact_copies_match_brute_force(documents):
    rows = made_up(300, 1)
    groups = defaultdict(list)
    for i, text in rows:
        groups[SPACE.sub(" ", text)].append(i)
    expected = {i: (min(same), len(same), i == min(same)) for same in groups.values() for i in same}
    for identifier in (None, lambda chunk: F.encode((F.length(chunk) % 5).cast("string"), "UTF-8")):
        found = group_copies(documents(rows), *([identifier] if identifier else []))
        assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found.collect()} == expected
    assert drop_copies(documents(rows)).count() == len(groups)


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def near_groups(sets):
    """The smallest member of each text's group, by comparing all texts with each other."""
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in sets}


@pytest.mark.parametrize("size", [4, 5])
def test_near_copies_match_brute_force(documents, size):
    rows = made_up(250, size)
    sets = {i: shingles(text, size) for i, text in rows}
    groups = near_groups(sets)
    found = group_near_copies(documents(rows), size).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), groups[i]) for i in sets}
    assert {r["doc_id"] for r in drop_near_copies(documents(rows), size).collect()} == {i for i in sets if groups[i] == i}


def test_near_copies_of_short_texts_match_brute_force(documents):
    # Made-up texts of 5 to 15 words, each followed by itself with a word more.
    draw = random.Random(9)
    texts = []
    for n in range(400):
        words = [f"w{draw.randrange(10_000)}" for _ in range(5 + n % 10)]
        texts += [" ".join(words), " ".join([*words, "more"])]
    sets = {i: shingles(text, 4) for i, text in enumerate(texts)}
    groups = near_groups(sets)
    assert sum(groups[i] != i for i in sets) > 250
    found = group_near_copies(documents(enumerate(texts)), 4).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == groups


def test_near_copies_among_texts_of_one_template(documents, monkeypatch):
    # Made-up texts that share half of their words; some also have near copies, and chains of these.
    draw = random.Random(5)
    frame = [f"t{n}" for n in range(60)]
    texts = []
    for n in range(150):
        words = [*frame[:30], *(f"w{draw.randrange(10**6)}" for _ in range(60)), *frame[30:]]
        texts.append(" ".join(words))
        for _ in range(n % 7 // 3 * 3):
            words[draw.randrange(len(words))] = "other"
            texts.append(" ".join(words))
    draw.shuffle(texts)
    sets = {i: shingles(text, 4) for i, text in enumerate(texts)}
    groups = near_groups(sets)
    monkeypatch.setattr(near_copies, "BLOCK", 5)
    found = near_copies.group_near_copies(documents(enumerate(texts)), 4).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == groups


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(300, 301), (301, 300), (400, 400), (None, 7)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(201), 0), 300: 300, 301: 300}


def test_shared_lines_match_brute_force(documents):
    draw = random.Random(3)
    lines = ["A shared notice of some length", "  a SHARED notice of some length\t", "short", "", "Another long line that is shared", "É" * 25, "é" * 25]
    rows = [(i, "\n".join(draw.choices(lines, k=draw.randint(1, 9)))) for i in range(12)] + [(20, lines[-1]), (21, None)]
    holders = defaultdict(set)

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for r in drop_repeated_lines(documents(rows)).collect():
        before = (dict(rows)[r["doc_id"]] or "").split("\n")
        stays = [x for x in before if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == r["doc_id"]]
        assert (r["text"], r["n_lines"], r["n_dropped"]) == ("\n".join(stays), len(before), len(before) - len(stays))


@pytest.mark.parametrize("operator", [group_copies, group_near_copies, drop_repeated_lines])
def test_every_odd_row_has_a_result(operator, odd, empty):
    assert operator(empty).count() == 0
    assert operator(odd).count() == odd.count()


@pytest.mark.parametrize("operator", [drop_copies, drop_near_copies])
def test_copies_go_from_odd_tables(operator, odd, empty):
    assert operator(empty).count() == 0
    left = operator(odd)
    assert left.columns == odd.columns
    assert left.where("text = 'one'").count() == 1
    assert left.where("text = 'no id'").count() == 1

"""Spans of personal data in made-up texts; no number or address belongs to anyone."""

import re

from moodgauge.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    values = [int(d) for d in reversed(digits)]
    return sum(v if n % 2 == 0 else sum(divmod(2 * v, 10)) for n, v in enumerate(values)) % 10 == 0


def confirmed(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": True,
        "ip": all(int(part) <= 255 for part in match.split(".")) if kind == "ip" else None,
        "card": 13 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def spans(spark_rows):
    return {row["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in row["spans"]] for row in spark_rows}


def test_base_kinds_match_plain_patterns(documents):
    import random

    draw = random.Random(4)
    parts = ["1", "29", "255", "256", "0", ".", ".", "-", " ", "+", "@", "a_", "b.c", "(", ")", "é", "\n", "😀"]
    parts += ["4111 1111 1111 1111", "x@y.com", "+49 30 1234567", "10.0.0.1"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(1500)]
    found = spans(find_personal_data(documents(enumerate(texts))).collect())
    for i, text in enumerate(texts):
        expected = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if confirmed(k, m[0])]
        assert [s for s in found[i] if s[0] in PATTERNS] == expected, text


def test_checksums_and_context_decide_on_further_kinds(documents):
    texts = [
        "My IBAN is GB82 WEST 1234 5698 7654 32 thanks",
        "My IBAN is GB83 WEST 1234 5698 7654 32 thanks",
        "SSN: 123-45-6789",
        "part 123-45-6789",
    ]
    found = spans(find_personal_data(documents(enumerate(texts))).collect())
    assert found == {0: [("iban", 11, 38)], 1: [], 2: [("ssn", 5, 16)], 3: []}


def test_context_reaches_past_other_matches_and_behind_a_match(documents):
    texts = [
        "SSN: 123-45-6789, 234-56-7890, 345-67-8901",
        "123-45-6789 is my social security number",
        "SSN" + " " * 40 + "123-45-6789" + " " * 40 + "SSN",
    ]
    found = spans(find_personal_data(documents(enumerate(texts))).collect())
    assert found == {0: [("ssn", 5, 16), ("ssn", 18, 29), ("ssn", 31, 42)], 1: [("ssn", 0, 11)], 2: []}


def test_account_numbers_end_where_their_country_says(documents):
    texts = [
        "IBAN AT61 1904 3002 3457 3201 BIC BKAUATWW",
        "AT61 1904 3002 3457 3201 DE89 3704 0044 0532 0130 00 2024",
        "BE68539007547034 EUR",
    ]
    found = spans(find_personal_data(documents(enumerate(texts))).collect())
    ibans = {i: [s[1:] for s in of if s[0] == "iban"] for i, of in found.items()}
    assert ibans == {0: [(5, 29)], 1: [(0, 24), (25, 52)], 2: [(0, 16)]}


def test_odd_texts(documents, odd, empty):
    assert find_personal_data(empty).count() == 0
    assert find_personal_data(odd).where("size(spans) > 0").count() == 0
    long = documents([(1, "1" * 100_000), (2, "a." * 50_000 + "@b.c"), (3, "+1" + " " * 100_000), (4, "x@y.zz " * 3000)])
    assert {i: len(s) for i, s in spans(find_personal_data(long).collect()).items()} == {1: 0, 2: 1, 3: 0, 4: 3000}


def test_places_hold_in_a_text_with_many_matches(documents):
    text = " ".join(f"é{n}@b.cc" for n in range(3000)) + " SSN 123-45-6789"
    found = spans(find_personal_data(documents([(1, text)])).collect())[1]
    assert found[:-1] == [("email", m.start(), m.end()) for m in re.finditer(PATTERNS["email"], text)]
    assert found[-1] == ("ssn", len(text) - 11, len(text))

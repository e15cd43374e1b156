import pytest
from pyspark.sql import functions as F

from moodgauge.functions.hashtags import first_hashtag
from moodgauge.functions.polarity import format_tally, polarity
from moodgauge.functions.timing import trailing_start, window_start

# (body, expected tag): the hashtag grammar's edge cases.
HASHTAG_CASES = [
    ("#blue sky", "blue"),
    ("x\n#blue", "blue"),
    ("(#blue)", "blue"),
    ("##blue", "blue"),
    ("#red and #blue", "red"),
    ("#Blue", "Blue"),
    ("#été", "été"),
    ("#東京", "東京"),
    ("#a-b_c9!", "a-b_c9"),
    ("it&#39;s", "39"),
    ("#null", "null"),
    ("a#blue", None),
    ("http://x.example/#blue", None),
    ("«#blue»", None),
    ("# blue", None),
    ("", None),
    (None, None),
    ("tab\t#x", "x"),
    ("ok. #-", "-"),
]


def test_first_hashtag_grammar(spark):
    df = spark.createDataFrame(HASHTAG_CASES, "body string, expected string")
    got = df.select("expected", first_hashtag(F.col("body")).alias("tag")).collect()
    for row in got:
        assert row["tag"] == row["expected"]


def test_polarity_is_exact(spark):
    cases = [
        ("POSITIVE", "positive"),
        ("VERY_POSITIVE", "positive"),
        ("NEGATIVE", "negative"),
        ("VERY_NEGATIVE", "negative"),
        ("NEUTRAL", "neutral"),
        ("positive", "neutral"),
        (" POSITIVE", "neutral"),
        ("MIXED", "neutral"),
        (None, "neutral"),
    ]
    df = spark.createDataFrame(cases, "sentiment string, expected string")
    for row in df.select("expected", polarity(F.col("sentiment")).alias("p")).collect():
        assert row["p"] == row["expected"]


@pytest.fixture(scope="module")
def lexicon(spark):
    rows = [
        ("love", 2, "word"),
        ("great", 2, "word"),
        ("good", 1, "word"),
        ("bad", -1, "word"),
        ("awful", -2, "word"),
        ("hate", -2, "word"),
        ("été", 3, "word"),
        ("not", 0, "negator"),
        ("no", 0, "negator"),
        ("never", 0, "negator"),
    ]
    return spark.createDataFrame(rows, "term string, weight int, kind string")


SCORER_CASES = [
    ("I love it, great work", "VERY_POSITIVE"),
    ("Good start", "POSITIVE"),
    ("just looking around", "NEUTRAL"),
    ("this is not good", "NEGATIVE"),
    ("awful, I hate it", "VERY_NEGATIVE"),
    ("NOT   GOOD!!!", "NEGATIVE"),
    ("not not good", "NEGATIVE"),
    ("never bad", "POSITIVE"),
    ("good123good", "POSITIVE"),
    ("ÉTÉ", "VERY_POSITIVE"),
    ("goodness", "NEUTRAL"),
    ("", "NEUTRAL"),
    (None, "NEUTRAL"),
    ("good good good", "VERY_POSITIVE"),
    ("no", "NEUTRAL"),
]


def test_window_start_and_trailing_start_ignore_time_zone(spark):
    df = spark.sql(
        "select timestamp'2024-03-31 01:59:59.999999' as t, timestamp'2024-03-31 02:00:00' as a"
    )
    before = df.select(window_start(F.col("t")).cast("string"), trailing_start(F.col("a"), 1).cast("string")).first()
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        moved = df.select(F.unix_micros(window_start(F.col("t"))), F.unix_micros(trailing_start(F.col("a"), 30))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before[0] == "2024-03-31 01:59:50"
    assert before[1] == "2024-03-30 02:00:00"
    assert moved[0] % 10_000_000 == 0
    a_us = df.select(F.unix_micros("a")).first()[0]
    assert moved[1] == a_us - 30 * 86_400_000_000


def test_format_tally(spark):
    row = spark.range(1).select(format_tally(F.lit(1), F.lit(22), F.lit(0)).alias("t")).first()
    assert row["t"] == "Negative = 1 Positive = 22 Neutral = 0"

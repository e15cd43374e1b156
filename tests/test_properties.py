import datetime as dt
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodgauge.functions.hashtags import first_hashtag
from moodgauge.operators.tallies import window_table, windowed_overall
from moodgauge.schemas import LABELLED_SCHEMA

ASCII_SPACE = "\t\n\x0b\x0c\r "
ASCII_PUNCT = "!\"#$%&'()*+,-.:;<=>?@[\\]^_`{|}~"  # every ASCII punctuation mark except '/'


def _tag_char(c):
    return unicodedata.category(c).startswith("L") or c in "0123456789-_"


def scan_first_hashtag(body):
    """The hashtag grammar read character by character."""
    if body is None:
        return None
    for i, c in enumerate(body):
        if c != "#":
            continue
        if i > 0 and body[i - 1] not in ASCII_SPACE and body[i - 1] not in ASCII_PUNCT:
            continue
        j = i + 1
        while j < len(body) and _tag_char(body[j]):
            j += 1
        if j > i + 1:
            return body[i + 1 : j]
    return None


ALPHABET = st.sampled_from(list("#ab Z9_-/.(!\t\n«é東") + [" ", "\U0001F600", "ß", "́"])


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=30))
def test_first_hashtag_matches_a_character_scanner(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r["tag"] for r in df.select(first_hashtag(F.col("body")).alias("tag")).collect()]
    assert got == [scan_first_hashtag(b) for b in bodies]


LABEL = st.sampled_from(["POSITIVE", "VERY_POSITIVE", "NEGATIVE", "VERY_NEGATIVE", "NEUTRAL", "positive", "MIXED", None])
POST = st.tuples(
    st.sampled_from(["ann", "Ann", " ann", None]),
    st.sampled_from(["#x hi", "(#y)", "#null", "plain", "a#b", None, ""]),
    st.integers(min_value=-50_000, max_value=50_000),
    LABEL,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(POST, min_size=0, max_size=40))
def test_window_table_laws(spark, posts):
    t0 = dt.datetime(2024, 1, 31)
    rows = [(str(i), None, nick, body, t0 + dt.timedelta(milliseconds=ms * 7), s) for i, (nick, body, ms, s) in enumerate(posts)]
    df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    table = window_table(df)
    sums = {
        (r["dimension"], r["window_start"]): (r["n"], r["p"], r["u"])
        for r in table.groupBy("dimension", "window_start")
        .agg(F.sum("negative").alias("n"), F.sum("positive").alias("p"), F.sum("neutral").alias("u"))
        .collect()
    }
    overall = {k[1]: v for k, v in sums.items() if k[0] == "all"}
    tagged = {k[1]: v for k, v in sums.items() if k[0] == "hashtag"}
    assert tagged == overall
    total = sum(sum(v) for v in overall.values())
    assert total == len(posts)
    user_total = sum(sum(v) for k, v in sums.items() if k[0] == "user")
    assert user_total == sum(1 for p in posts if p[0] is not None)
    assert windowed_overall(df).count() == len(overall)
    assert all(r["negative"] + r["positive"] + r["neutral"] >= 1 for r in table.collect())

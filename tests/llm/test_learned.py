"""The learned operators: held-out accuracy, and their gradients against small differences."""

import html
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodgauge.llm import main_text, page_blocks, text_quality


def test_quality_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    scored = text_quality.score_quality(docs, labels).where("held_out").join(labels, "doc_id").collect()
    assert len(scored) > 50
    assert np.mean([r["predicted"] == r["quality"] for r in scored]) > 0.95


def test_quality_of_odd_and_empty_tables(spark, odd, empty):
    labels = spark.createDataFrame([(1, None), (2, 7), (None, 1)], "doc_id long, quality int")
    found = text_quality.score_quality(odd, labels)
    assert found.count() == odd.count()
    assert found.where("score <> 0.5 OR predicted <> 1").isEmpty()
    assert text_quality.score_quality(empty, labels).count() == 0


def test_a_long_labelled_text_is_learned_from_in_part(documents, monkeypatch):
    # Made-up texts: the good ones are words, the poor ones signs; one of them is very long.
    rows = [(n, "plain words of a text. " * 9 if n % 2 else "$$ ## || %% " * 9) for n in range(200)] + [(201, "plain words of a text. " * 100_000)]
    labels = documents(rows).selectExpr("doc_id", "cast(doc_id % 2 as int) AS quality")
    learned = []
    fit = text_quality.PassageAttention.fit
    monkeypatch.setattr(text_quality.PassageAttention, "fit", lambda self, bags, marks: learned.extend(map(len, bags)) or fit(self, bags, marks))
    found = text_quality.score_quality(documents(rows), labels).collect()
    assert max(learned) == text_quality.TRAINING_PASSAGES
    assert all(r["predicted"] == r["doc_id"] % 2 for r in found)


def slopes_agree(weights, loss, slopes):
    draw = random.Random(1)
    for name, slope in slopes.items():
        place = tuple(draw.randrange(n) for n in slope.shape)
        kept = weights[name][place]
        weights[name][place] = kept + 1e-5
        above = loss()
        weights[name][place] = kept - 1e-5
        below = loss()
        weights[name][place] = kept
        assert slope[place] == pytest.approx((above - below) / 2e-5, abs=1e-6), name


def test_attention_gradients():
    draw = np.random.default_rng(0)
    model = text_quality.PassageAttention()
    model.p["score"] = draw.normal(size=model.p["score"].shape)
    x, counts, labels = draw.normal(size=(9, text_quality.N_FEATURES)), np.array([1, 5, 3]), np.array([1.0, 0.0, 1.0])

    def loss():
        chance = model._forward(x, counts)["chance"]
        return -np.mean(labels * np.log(chance) + (1 - labels) * np.log(1 - chance))

    slopes_agree(model.p, loss, model._gradients(x, counts, labels))


def test_main_text_of_made_pages_with_texts_not_trained_on(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    model = main_text.train(pages.where("page_id % 2 = 0"))
    held_out = pages.where("page_id % 2 = 1").limit(60).collect()
    maker = main_text.PageMaker([b.text for row in held_out for b in page_blocks.read_blocks(row["html"])], seed=77)
    read = [page_blocks.read_blocks(maker.page()) for _ in range(200)]
    found = model.label([page_blocks.block_features(blocks) for blocks in read])
    right = [b.main == main for blocks, labels in zip(read, found, strict=True) for b, main in zip(blocks, labels, strict=True)]
    assert np.mean(right) > 0.97


def article(page):
    """The text of the article element, cut out by patterns that fit the stored pages."""
    inside = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = re.split("</?(?:p|h1)>", re.sub("</?b>", "", inside).replace("<br>", " "))
    return "\n".join(filter(None, (" ".join(html.unescape(block).split()) for block in blocks)))


@pytest.mark.parametrize("longer", ["", "<p>One more paragraph, said again and again.</p>" * 450])
def test_stored_pages_give_their_articles(spark, sf001, longer):
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet")).where("html LIKE '%<article>%'")
    pages = pages.withColumn("html", F.replace("html", F.lit("</article>"), F.lit(f"{longer}</article>")))
    # Made-up pages that consist of little more than a text.
    bare = {
        -1: "<p>Only one paragraph of plain text stands on this page and nothing else.</p>",
        -2: "<html><body><h1>A title</h1><p>And one paragraph, with a few words.</p></body></html>",
    }
    pages = pages.select("page_id", "url", "html").unionAll(spark.createDataFrame([(i, "u", h) for i, h in bare.items()], "page_id long, url string, html string"))
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert found.pop(-1) == bare.pop(-1)[3:-4]
    assert found.pop(-2) == "A title\nAnd one paragraph, with a few words."
    assert found == {r["page_id"]: article(r["html"]) for r in pages.where("page_id >= 0").collect()}


def test_main_text_of_odd_and_empty_tables(spark):
    # Made-up pages, some of them broken on purpose.
    pages = [None, "", " ", "<", "<p>", "</p></p>", "<!-- <p>x</p>", "<script>var a = '<p>'", "<div>" * 3000 + "x", "&nbsp;&#0;&bogus;"]
    table = spark.createDataFrame(list(enumerate([*pages, None])), "page_id long, html string").selectExpr("*", "'u' AS url", "'t' AS text")
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(table).collect()}
    assert len(found) == len(pages) + 1
    assert found[0] == found[1] == found[2] == ""
    assert main_text.extract_main_text(table.limit(0)).count() == 0


def test_blocks_of_a_page():
    page = "<body><nav><a href='/'>Home</a></nav><article><h1>Caf&eacute;</h1><p>One <b>two<br>three\n four<p>five &lt;x&gt;</article><script>no</script>"
    assert [b.text for b in page_blocks.read_blocks(page)] == ["Home", "Café", "One two three four", "five <x>"]


@pytest.mark.parametrize("between", ["</head><body>", "<body>", "</head>", ""])
@pytest.mark.parametrize("start", ["<p>One</p>", "<b>One</b><p>", "One<p>"])
def test_a_head_ends_without_its_end_tag(between, start):
    head = "<html><head><meta charset='utf-8'><title>No</title><noscript><img src='x'>No</noscript><style>no</style>\n"
    assert [b.text for b in page_blocks.read_blocks(f"{head}{between}{start}Two")] == ["One", "Two"]

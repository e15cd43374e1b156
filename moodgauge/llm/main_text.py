"""Main text of web pages: a recurrent network reads all blocks of a page and labels each.

A bidirectional LSTM sees tag paths and hashed words of the whole block sequence, so a block is judged by what
comes before and after it. It is trained on pages that are laid out afresh, in many ways and with known labels,
from texts of the pages at hand.
"""

from __future__ import annotations

import html as entities
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.optimiser import Adam
from moodgauge.llm.page_blocks import MARK, N_FEATURES, block_features, read_blocks

#: So many pages, of whatever length, each lend so many of their texts to the training pages, cut to so many characters.
SAMPLED_PAGES, SAMPLED_TEXTS, SAMPLED_CHARS = 300, 60, 2000
TRAINING_PAGES = 1000
#: Shares of training pages with nothing around the article, and of other parts that go under the first of their names.
BARE_PAGES, PLAIN_NAMES = 0.15, 0.4
#: Blocks of similar pages that are labelled together.
BLOCKS_AT_ONCE = 4096

#: Names under which page parts go, as tags with class or id.
MAIN = [
    "article", "main", 'div class="content"', 'div id="content"', 'div class="article-body"', 'div class="post"',
    'div class="entry-content"', 'section class="story"', 'div class="post-content"', 'div itemprop="articleBody"',
    'div class="text"', 'main id="main"', 'article class="post"', "div", 'div class="page-body"',
]
MENU = ["nav", 'div class="menu"', 'ul class="nav"', 'div id="navigation"', 'div class="breadcrumb"', 'nav class="navbar"']
HEADER = ["header", 'div class="header"', 'div id="header"', 'div class="masthead"', 'div class="top-bar"', 'header class="site"']
FOOTER = ["footer", 'div class="footer"', 'div id="footer"', 'div class="copyright"', 'footer class="site"', 'div class="legal"']
SIDE = [
    "aside", 'div class="sidebar"', 'div id="sidebar"', 'aside class="related"', 'div class="widget"', 'div class="related"',
    'section class="recommended"', 'div class="share social"', 'div class="tags"',
]
ADVERT = ['div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="banner"', 'div class="promo"', 'div class="sponsored"']
NOTICE = [
    'div class="cookie"', 'div class="notice"', 'div id="cookie-notice"', 'div class="popup modal"', 'div class="newsletter"',
    'div class="alert"', 'div class="consent"', 'div role="dialog"',
]
COMMENTS = [
    'div class="comments"', 'section id="comments"', 'div id="disqus"', 'ol class="comment-list"', 'div class="comment"',
    'section class="discussion"', 'div class="replies"',
]


class PageMaker:
    """Lays out training pages from given texts; the main text carries the attribute MARK."""

    def __init__(self, texts: list[str], seed: int = 11):
        self.draw = random.Random(seed)
        self.long = [t for t in texts if len(t) >= 60] or ["A longer sentence stands here, for want of any other text."]
        self.short = [t for t in texts if len(t) < 60] or ["More"]

    def _words(self, most: int) -> str:
        words = self.draw.choice(self.long).split()
        start = self.draw.randrange(len(words))
        return entities.escape(" ".join(words[start : start + self.draw.randint(1, most)]))

    def _text(self) -> str:
        kind = self.draw.random()
        if kind < 0.2:
            return entities.escape(self.draw.choice(self.short))
        return self._words(25) if kind < 0.4 else entities.escape(self.draw.choice(self.long))

    def _within(self, opening: str, body: str) -> str:
        return f"<{opening}>{body}</{opening.split()[0]}>"

    def _links(self) -> str:
        links = "".join(f'<li><a href="/">{self._words(4)}</a></li>' for _ in range(self.draw.randint(1, 8)))
        return f"<ul>{links}</ul>" if self.draw.random() < 0.8 else links.replace("li>", "span>")

    def _aside(self, names: list[str]) -> str:
        """A part that is not main text: links, short lines or whole paragraphs."""
        kind = self.draw.random()
        if kind < 0.3:
            body = self._links()
        elif kind < 0.6:
            body = self._text()
        else:
            body = "".join(f"<p>{self._text()}</p>" for _ in range(self.draw.randint(1, 4)))
        if self.draw.random() < 0.3:
            body = f"<h3>{self._words(5)}</h3>{body}"
        return self._within(names[0] if self.draw.random() < PLAIN_NAMES else self.draw.choice(names), body)

    def _article(self) -> str:
        parts = [f"<h1 {MARK}>{self._words(12)}</h1>"] if self.draw.random() < 0.85 else []
        for _ in range(self.draw.choice([1, 2, 4, 8, 14])):
            kind = self.draw.random()
            if kind < 0.8:
                parts.append(f"<p {MARK}>{self._text()}" + "</p>" * (self.draw.random() < 0.8))
            elif kind < 0.87:
                parts.append(f"<h2 {MARK}>{self._words(8)}</h2>")
            elif kind < 0.94:
                parts.append(f"<ul {MARK}>" + "".join(f"<li>{self._text()}</li>" for _ in range(3)) + "</ul>")
            else:
                parts.append(f"<blockquote {MARK}>{self._text()}</blockquote>")
            if self.draw.random() < 0.06:
                parts.append(self._aside(ADVERT + SIDE))
        return "".join(parts)

    def _wrapped_article(self) -> str:
        return self._within(self.draw.choice(MAIN[:2] if self.draw.random() < 0.4 else MAIN), self._article())

    def _bare_article(self) -> str:
        """An article with nothing around it, often no more than one paragraph or plain text."""
        kind = self.draw.random()
        if kind < 0.4:
            return f"<p {MARK}>{self._text()}</p>"
        return f"<div {MARK}>{self._text()}</div>" if kind < 0.7 else self._article()

    def page(self) -> str:
        """A page with parts around the article, or a bare one; the article may lack an element of its own."""
        chance = self.draw.random
        if chance() < BARE_PAGES:
            article = self._bare_article()
            return article if chance() < 0.5 else f"<html><body>{article}</body></html>"
        form = f"<form><label>{self._words(3)}</label><button>{self._words(2)}</button></form>"
        comments = "".join(f'<div class="comment"><p>{self._text()}</p></div>' for _ in range(self.draw.randint(1, 5)))
        menu = self._within(self.draw.choice(MENU), self._links())
        before = [self._aside(HEADER)] * (chance() < 0.4) + [menu] * (chance() < 0.85)
        before += [self._aside(ADVERT)] * (chance() < 0.5) + [self._aside(NOTICE)] * (chance() < 0.3) + [self._aside(SIDE)] * (chance() < 0.2)
        after = [self._aside(SIDE)] * (chance() < 0.35) + [self._within(self.draw.choice(COMMENTS), comments)] * (chance() < 0.35)
        after += [form] * (chance() < 0.25) + [self._aside(ADVERT)] * (chance() < 0.15)
        after += [self._aside(NOTICE)] * (chance() < 0.15) + [self._aside(FOOTER)] * (chance() < 0.9)
        article = self._article() if chance() < 0.04 else self._wrapped_article()
        body = "".join([*before, article, *after])
        return f"<html><body>{f'<div class="wrapper">{body}</div>' if chance() < 0.3 else body}</body></html>"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Bidirectional LSTM that gives each block of a page its chance to be main text."""

    def __init__(self, hidden: int = 24, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        self.p = {"out": draw.normal(0, 0.2, 2 * hidden), "base": np.zeros(1)}
        for way in "ab":
            self.p[f"in_{way}"] = draw.normal(0, N_FEATURES**-0.5, (N_FEATURES, 4 * hidden))
            self.p[f"again_{way}"] = draw.normal(0, hidden**-0.5, (hidden, 4 * hidden))
            self.p[f"bias_{way}"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)

    def _read(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states after each block, and what the way back needs. x is by block, page and feature."""
        size, again = self.hidden, self.p[f"again_{way}"]
        given = x @ self.p[f"in_{way}"] + self.p[f"bias_{way}"]
        state, memory = np.zeros((2, x.shape[1], size))
        states, steps = np.empty((*x.shape[:2], size)), []
        for t in range(len(x)):
            gates = given[t] + state @ again
            take, keep, show = (_sigmoid(gates[:, k * size : (k + 1) * size]) for k in range(3))
            new = np.tanh(gates[:, 3 * size :])
            old, memory = memory, keep * memory + take * new
            seen = np.tanh(memory)
            steps.append((state, old, take, keep, show, new, seen))
            state = states[t] = show * seen
        return states, steps

    def _read_back(self, x: np.ndarray, way: str, steps: list, dstates: np.ndarray) -> dict[str, np.ndarray]:
        again = self.p[f"again_{way}"]
        dgates = np.empty((*x.shape[:2], 4 * self.hidden))
        dagain, dstate, dmemory = np.zeros_like(again), 0.0, 0.0
        for t in range(len(x) - 1, -1, -1):
            state, old, take, keep, show, new, seen = steps[t]
            dstate = dstate + dstates[t]
            dmemory = dmemory + dstate * show * (1 - seen**2)
            parts = (dmemory * new * take * (1 - take), dmemory * old * keep * (1 - keep), dstate * seen * show * (1 - show))
            dgates[t] = np.concatenate([*parts, dmemory * take * (1 - new**2)], axis=1)
            dagain += state.T @ dgates[t]
            dstate, dmemory = dgates[t] @ again.T, dmemory * keep
        flat = dgates.reshape(-1, 4 * self.hidden)
        return {f"in_{way}": x.reshape(-1, N_FEATURES).T @ flat, f"again_{way}": dagain, f"bias_{way}": flat.sum(0)}

    @staticmethod
    def _line_up(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Pages side by side, padded at the end; the same back to front; places of the latter; which blocks exist."""
        sizes = np.array([len(page) for page in pages])
        place = np.arange(sizes.max())[:, None]
        x = np.zeros((sizes.max(), len(pages), N_FEATURES), np.float32)
        for n, page in enumerate(pages):
            x[: len(page), n] = page
        back = np.where(place < sizes, sizes - 1 - place, place)
        return x, np.take_along_axis(x, back[:, :, None], 0), back, place < sizes

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 12, batch: int = 32) -> BlockLabeller:
        draw, adam = np.random.default_rng(2), Adam(self.p, decay=1e-5)
        for epoch in range(epochs):
            order = draw.permutation(len(pages))
            for at in range(0, len(pages), batch):
                chosen = order[at : at + batch]
                x, reverse, back, real = self._line_up([pages[i] for i in chosen])
                ahead, steps_a = self._read(x, "a")
                behind, steps_b = self._read(reverse, "b")
                both = np.concatenate([ahead, np.take_along_axis(behind, back[:, :, None], 0)], axis=2)
                wanted = self._line_up_labels([labels[i] for i in chosen], real.shape)
                error = (_sigmoid(both @ self.p["out"] + self.p["base"]) - wanted) * real / real.sum()
                dboth = error[:, :, None] * self.p["out"]
                slopes = {"out": np.einsum("tb,tbh->h", error, both), "base": error.sum(keepdims=True)[0]}
                slopes |= self._read_back(x, "a", steps_a, dboth[:, :, : self.hidden])
                dbehind = np.take_along_axis(dboth[:, :, self.hidden :], back[:, :, None], 0)
                slopes |= self._read_back(reverse, "b", steps_b, dbehind)
                adam.apply(slopes, 0.01 * (1 - epoch / epochs))
        return self

    @staticmethod
    def _line_up_labels(labels: list[np.ndarray], shape: tuple[int, int]) -> np.ndarray:
        lined = np.zeros(shape)
        for n, of_page in enumerate(labels):
            lined[: len(of_page), n] = of_page
        return lined

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page is main text. Pages of similar length are read together."""
        found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        waiting: list[int] = []
        order = sorted((n for n, page in enumerate(pages) if len(page)), key=lambda n: len(pages[n]))
        for n, following in zip(order, [*order[1:], None], strict=False):
            waiting.append(n)
            if following is None or len(pages[following]) * (len(waiting) + 1) > BLOCKS_AT_ONCE:
                x, reverse, back, _ = self._line_up([pages[i] for i in waiting])
                behind = np.take_along_axis(self._read(reverse, "b")[0], back[:, :, None], 0)
                both = np.concatenate([self._read(x, "a")[0], behind], axis=2)
                main = both @ self.p["out"] + self.p["base"] > 0
                for column, i in enumerate(waiting):
                    found[i] = main[: len(pages[i]), column]
                waiting = []
        return found


def _sample_texts(html: str) -> list[str]:
    """Up to SAMPLED_TEXTS texts from all over a page."""
    texts = [block.text[:SAMPLED_CHARS] for block in read_blocks(html)]
    return random.Random(len(texts)).sample(texts, min(SAMPLED_TEXTS, len(texts)))


def train(pages: DataFrame, sampled: int = SAMPLED_PAGES, made: int = TRAINING_PAGES) -> BlockLabeller:
    """A labeller trained on made pages with texts of at most sampled pages, chosen by a hash of page_id.

    The sampled pages are read in the tasks. What comes here is bounded by SAMPLED_TEXTS and SAMPLED_CHARS.
    """
    usable = pages.select("page_id", F.col("html").cast("string").alias("html")).where("html <> ''")
    # Only numbers are sorted; the pages themselves are read for the sample alone.
    chosen = usable.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(sampled).collect()
    drawn = usable.where(F.col("page_id").isin([row["page_id"] for row in chosen])).dropDuplicates(["page_id"])

    @F.arrow_udf("array<string>")
    def lent(documents: pa.Array) -> pa.Array:
        return pa.array(map(_sample_texts, documents.to_pylist()), pa.list_(pa.string()))

    rows = drawn.select("page_id", lent("html").alias("texts")).collect()
    maker = PageMaker([text for row in sorted(rows, key=lambda row: row["page_id"]) for text in row["texts"]])
    read = [read_blocks(maker.page()) for _ in range(made)]
    labels = [np.array([block.main for block in blocks], float) for blocks in read]
    return BlockLabeller().fit([block_features(blocks) for blocks in read], labels)


def main_text(pages: DataFrame, model: BlockLabeller, html: str = "html") -> Column:
    """The main text of each page: its blocks in page order, joined by line feeds."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def extract(documents: pa.Array) -> pa.Array:
        texts: list[str] = []
        for start in range(0, len(documents), 256):
            read = [read_blocks(page) for page in documents[start : start + 256].to_pylist()]
            labels = shared.value.label([block_features(blocks) for blocks in read])
            for blocks, main in zip(read, labels, strict=True):
                texts.append("\n".join(block.text for block, of_main in zip(blocks, main, strict=True) if of_main))
        return pa.array(texts, pa.string())

    return extract(pages[html].cast("string"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text (the main text, empty if there is none), one row for each input row.

    Only page_id, url and html are read; other columns may have any name. Null, empty and blank pages have an
    empty text. Pages of any length are read whole. Repeated rows give equal results. An empty table gives an empty result.
    """
    return pages.select("page_id", "url", main_text(pages, train(pages)).alias("text"))

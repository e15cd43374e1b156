"""Pages cut into blocks of text, each with what a labeller may look at."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np

#: Elements inside a line of text; all others begin and end blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content, which never stay open.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = frozenset("head script style template noscript svg math iframe object canvas select option textarea title".split())
#: Elements that can stand in a head. Any other, and text, ends an open head, since pages may leave out </head>.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: An element of the first kind ends an open one of the second.
CLOSES = {tag: {tag} for tag in ("li", "option", "tr", "body")} | {
    "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
}
#: Attribute that marks the main text of training pages.
MARK = "data-main"
PATH_PLACES, WORD_PLACES = 96, 32
N_FEATURES = PATH_PLACES + WORD_PLACES + 6


@dataclass
class Block:
    """A stretch of text between block borders."""

    path: tuple[str, ...]
    main: bool
    texts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.texts).split())


class _Reader(HTMLParser):
    """Follows open elements and collects the blocks between them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...], bool]] = []
        self.blocks: list[Block] = []
        self.current: Block | None = None

    def _close_to(self, depth: int) -> None:
        if any(tag not in INLINE for tag, _, _ in self.open[depth:]):
            self.current = None
        del self.open[depth:]

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag not in INLINE:
            self.current = None
            # A new block ends an open paragraph and the styles left open in it.
            while self.open and (self.open[-1][0] in INLINE or self.open[-1][0] == "p"):
                self.open.pop()
            if self.open and self.open[-1][0] in CLOSES.get(tag, ()):
                self.open.pop()
        elif tag == "br":
            self.handle_data("\n")
        if tag in VOID:
            return
        given = dict(attrs)
        names = re.findall(r"[a-z]+", f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}".lower())
        above = self.open[-1][2] if self.open else False
        self.open.append((tag, (f"<{tag}", *names), above or MARK in given))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self._close_to(depth)
                return
            if tag in INLINE and self.open[depth][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.current is None:
            if data.isspace():
                return
            self._end_head()
            if any(tag in HIDDEN for tag, _, _ in self.open):
                return
            path = tuple(name for tag, names, _ in self.open if tag not in INLINE for name in names)
            self.current = Block(path, self.open[-1][2] if self.open else False)
            self.blocks.append(self.current)
        self.current.texts.append(data)
        if any(tag == "a" for tag, _, _ in self.open):
            self.current.linked += len(data)


def read_blocks(html: str | None) -> list[Block]:
    """The blocks with text of a page, in page order; none for null, empty and blank pages."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    return [block for block in reader.blocks if not all(map(str.isspace, block.texts))]


def block_features(blocks: list[Block]) -> np.ndarray:
    """A row for each block: hashed names of its tag path, hashed words, and its length, links, signs and place."""
    rows = np.zeros((len(blocks), N_FEATURES), np.float32)
    for n, (row, block) in enumerate(zip(rows, blocks, strict=True)):
        text = block.text
        for name in block.path:
            place = zlib.crc32(name.encode())
            row[place % PATH_PLACES] += 1 if place & 0x10000 else -1
        words = np.fromiter((zlib.crc32(word) for word in text.lower().encode("utf-8", "replace").split()), np.int64)
        counts = np.bincount(words % WORD_PLACES, minlength=WORD_PLACES)
        row[PATH_PLACES : PATH_PLACES + WORD_PLACES] = counts / max(1, len(words))
        ends = sum(map(text.count, ".!?,"))
        row[-6:] = (
            np.log1p(len(text)) / 5, min(1, block.linked / max(1, len(text))), ends / max(1, len(words)),
            text[-1:] in ".!?", n / len(blocks), len(blocks) / (len(blocks) + 20),
        )
    return rows

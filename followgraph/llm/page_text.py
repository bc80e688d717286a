"""The main text of web pages, by a graphical model over the page's element tree.

Every block element of a page is main text or not. A potential of its own says what its
tag, its class names, its text and its links suggest; a potential with its parent says
how the two go together. The graph is a tree, so one sum-product pass up and one down
give exact marginals. Pages of a batch are passed through level by level, all at once.

The potentials are trained on labelled pages by maximum likelihood: the gradient is the
difference between what the labels show and what the marginals expect.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from followgraph.llm.rowwise import with_text_result

#: Elements that are part of a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("script style noscript template head title svg math iframe object canvas select textarea button".split())
#: Elements that stand within a line although they are no text of it.
WITHIN_LINES = UNREAD - {"head", "title"} | frozenset("area audio embed input link map meta meter output param picture progress slot source track video".split())
#: Elements that can stand in a head; any other one, like text, ends an open head.
IN_HEAD = frozenset("base head html link meta noframes noscript script style template title".split())
#: Elements that end an open paragraph, and elements that end an open one of their own kind.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
ENDS_OWN_KIND = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDS = frozenset("ul ol dl table article section div nav aside body main".split())
_NAME = re.compile(r"[a-z]+")

BUCKETS = 256


@dataclass
class Block:
    """A block element: its place in the tree, what names it, and its texts."""

    parent: int
    depth: int
    names: set[str]
    text: int = 0  # characters directly inside, also in inline elements
    linked: int = 0  # those within links
    marks: int = 0  # commas and full stops


@dataclass
class Page:
    """A parsed page: blocks, and pieces of text in page order with their block and line."""

    blocks: list[Block] = field(default_factory=list)
    pieces: list[tuple[int, int, str]] = field(default_factory=list)  # block, line, text


class _Parser(HTMLParser):
    """Builds the block tree. Missing end tags are supplied as browsers do for heads, paragraphs, lists and tables."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page([Block(-1, 0, {"page"})])
        self.open: list[tuple[str, int]] = [("", 0)]  # tag, block
        self.unread = self.links = self.line = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag == "br":
            self.handle_data(" ")
        if self.unread:
            pass  # what an unread element holds ends nothing outside of it
        elif tag in ENDS_PARAGRAPH:
            self._close({"p"}, across=False)
        elif tag in ENDS_OWN_KIND:
            self._close(ENDS_OWN_KIND[tag], across=False)
        self._end_line(tag)
        if tag in VOID:
            return
        block = self.open[-1][1]
        if tag not in INLINE | WITHIN_LINES | UNREAD:
            names = {f"<{tag}>"}
            for key, value in attrs:
                if key in ("class", "id", "role", "aria-label", "itemprop"):
                    names.update(_NAME.findall((value or "").lower()))
                elif key in ("hidden", "aria-hidden") or (key == "style" and "none" in (value or "")):
                    names.add("[hidden]")
            self.page.blocks.append(Block(block, self.page.blocks[block].depth + 1, names))
            block = len(self.page.blocks) - 1
        self.open.append((tag, block))
        self.unread += tag in UNREAD
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._close({tag}, across=tag not in INLINE)
        self._end_line(tag)

    def _end_line(self, tag: str) -> None:
        """Start a new line of text at a block, but not at what an unread element holds."""
        if tag not in INLINE | WITHIN_LINES and not self.unread:
            self.line += 1

    def _end_head(self) -> None:
        if self.open[-1][0] == "head":
            self.handle_endtag("head")

    def _close(self, tags: set[str], across: bool) -> None:
        """Close the innermost open element of ``tags`` with all inside it; only ``across`` looks past containers."""
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.open[i][0]
            if tag in tags:
                for inner, _ in self.open[i:]:
                    self.unread -= inner in UNREAD
                    self.links -= inner == "a"
                del self.open[i:]
                return
            if tag in _HOLDS and not across:
                return

    def handle_data(self, data: str) -> None:
        if self.unread and data.strip():
            self._end_head()
        if self.unread:
            return
        number = self.open[-1][1]
        self.page.pieces.append((number, self.line, data))
        block, size = self.page.blocks[number], len(data.strip())
        block.text += size
        block.linked += size if self.links else 0
        block.marks += data.count(",") + data.count(".")


def parse_page(html: str) -> Page:
    parser = _Parser()
    parser.feed(html)
    parser.close()
    return parser.page


def _lines(page: Page, chosen: np.ndarray | None = None) -> list[tuple[int, str]]:
    """The page's lines of text with their blocks: white space made one space, empty lines left out."""
    lines: list[tuple[int, int, list[str]]] = []
    for block, line, text in page.pieces:
        if chosen is None or chosen[block]:
            if lines and lines[-1][1] == line and lines[-1][0] == block:
                lines[-1][2].append(text)
            else:
                lines.append((block, line, [text]))
    joined = [(block, " ".join("".join(parts).split())) for block, _, parts in lines]
    return [(block, text) for block, text in joined if text]


@dataclass
class Forest:
    """The block trees of some pages in one numbering, ready for message passing."""

    parent: np.ndarray
    levels: list[np.ndarray]  # blocks by depth
    names: tuple[np.ndarray, np.ndarray]  # block and bucket of every name
    numbers: np.ndarray  # blocks x numeric features


def _bucket(name: str) -> int:
    return zlib.crc32(name.encode()) % BUCKETS


def build_forest(pages: list[Page]) -> Forest:
    parent, depth, owner, bucket, numbers = [], [], [], [], []
    for page in pages:
        base = len(parent)
        for block in page.blocks:
            for name in block.names:
                owner.append(len(parent))
                bucket.append(_bucket(name))
            parent.append(block.parent + base if block.parent >= 0 else -1)
            depth.append(block.depth)
            share = block.linked / block.text if block.text else 0.0
            numbers.append((1.0, block.text > 0, min(block.text, 400) / 400, share, share > 0.5, min(block.marks, 8) / 8))
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(np.array(depth)[order])) + 1)
    return Forest(np.array(parent), levels, (np.array(owner, int), np.array(bucket, int)), np.array(numbers, float))


@dataclass
class TreeModel:
    """Log potentials for label 1 (main text) of a block, and of a parent and child together."""

    names: np.ndarray
    numbers: np.ndarray
    pair: np.ndarray  # parent label x child label

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """The chance of being main text for every block, and of all label pairs for every parent and child."""
        n = len(forest.parent)
        up = np.zeros((n, 2))
        up[:, 1] = forest.numbers @ self.numbers
        np.add.at(up[:, 1], forest.names[0], self.names[forest.names[1]])
        sent = np.zeros((n, 2))
        for level in reversed(forest.levels[1:]):
            sent[level] = np.logaddexp.reduce(up[level][:, None, :] + self.pair, axis=2)
            np.add.at(up, forest.parent[level], sent[level])
        both, pairs = up.copy(), np.zeros((n, 2, 2))
        for level in forest.levels[1:]:
            above = both[forest.parent[level]] - sent[level]
            joint = above[:, :, None] + self.pair + up[level][:, None, :]
            both[level] = np.logaddexp.reduce(joint, axis=1)
            pairs[level] = np.exp(joint - np.logaddexp.reduce(joint.reshape(-1, 4), axis=1)[:, None, None])
        return 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500))), pairs


def _labels(page: Page, main: str) -> np.ndarray:
    """A block is main text if most of its own text is; one without text follows its children."""
    wanted = set(main.split("\n"))
    score = np.zeros(len(page.blocks))
    for block, line in _lines(page):
        score[block] += len(line) if line in wanted else -len(line)
    for i in range(len(page.blocks) - 1, 0, -1):
        if not page.blocks[i].text:
            score[i] = np.sign(score[i])
        if not page.blocks[page.blocks[i].parent].text:
            score[page.blocks[i].parent] += np.sign(score[i]) or -0.5
    return (score > 0).astype(float)


def train_model(pages: list[tuple[str, str]], steps: int = 300, rate: float = 2.0, penalty: float = 1e-4) -> TreeModel:
    """Fit a model to ``(html, main text)`` pairs, the text as :func:`main_text` should return it."""
    parsed = [parse_page(html) for html, _ in pages]
    truth = np.concatenate([_labels(p, main) for p, (_, main) in zip(parsed, pages, strict=True)])
    forest = build_forest(parsed)
    model = TreeModel(np.zeros(BUCKETS), np.zeros(forest.numbers.shape[1]), np.zeros((2, 2)))
    child = np.flatnonzero(forest.parent >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[forest.parent[child]].astype(int), truth[child].astype(int)), 1)
    n, speed = len(truth), TreeModel(np.zeros(BUCKETS), np.zeros(forest.numbers.shape[1]), np.zeros((2, 2)))
    for _ in range(steps):
        chance, pairs = model.marginals(forest)
        error = truth - chance
        slopes = (np.bincount(forest.names[1], error[forest.names[0]], BUCKETS), forest.numbers.T @ error, seen - pairs.sum(axis=0))
        for name, slope in zip(("names", "numbers", "pair"), slopes, strict=True):
            value = getattr(model, name)
            step = 0.9 * getattr(speed, name) + slope / n - penalty * value
            setattr(speed, name, step)
            setattr(model, name, value + rate * step)
    return model


def main_text(pages: list[str], model: TreeModel) -> list[str]:
    """The main text of each page: its lines joined by line breaks."""
    parsed = [parse_page(html) for html in pages]
    if not parsed:
        return []
    chosen = model.marginals(build_forest(parsed))[0] >= 0.5
    ends = np.cumsum([len(p.blocks) for p in parsed])
    return ["\n".join(t for _, t in _lines(p, chosen[e - len(p.blocks) : e])) for p, e in zip(parsed, ends, strict=True)]


def _extractor(model: TreeModel, at_once: int = 200) -> Callable[[pa.Array], pa.Array]:
    def of_pages(pages: pa.Array) -> pa.Array:
        values = [h or "" for h in pages.to_pylist()]
        return pa.array([t for i in range(0, len(values), at_once) for t in main_text(values[i : i + at_once], model)], pa.string())

    return of_pages


def with_main_text(pages: DataFrame, labelled: DataFrame, name: str = "text", html_col: str = "html", sample: int = 2000) -> DataFrame:
    """``pages`` with a last column ``name``, the main text of each page's whole html.

    White space inside a block becomes one space and blocks are joined by line breaks; a
    null or empty page gives an empty text. The model is trained on up to ``sample`` rows of
    ``labelled(html, main_text)``. Rows are kept as they are.
    """
    rows = labelled.select("html", "main_text").dropna().orderBy("html").limit(sample).collect()
    return with_text_result(pages, html_col, name, StringType(), partial(_extractor, train_model([(r.html, r.main_text) for r in rows])))

"""Main text of web pages: a conditional random field over the text blocks of a page.

A page is read into its leaf blocks: the stretches of text between block-level
tags. Each block has features from its ancestors' tags, class names and ids, and
from its text. A linear-chain model with two labels, trained on labelled pages,
weighs them together with the labels of the neighbouring blocks, and the best
label sequence of the whole page decides what belongs to the article.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.labelled_pages import MAIN_MARK, labelled_pages
from paddock.sources.tables import load

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])[^>]*+(?<=/)>"
    r"|<(script|style|noscript|template|title|svg|select|textarea|iframe)(?=[\s/>])[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+>|<(/?)([a-z][^\s/>]*+)([^>]*+)>""",
    re.S | re.I)
# A comment, script or the like that runs to the end of the page.
_UNCLOSED = re.compile(r"<!--(?!.*-->\Z)|<(script|style|noscript|template|title|svg|select|textarea|iframe)(?=[\s/>])"
                       r"(?!.*(?:</\1\s*+>|/>)\Z)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Opening one of these ends an open element of the same kind.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())


@dataclass
class Block:
    """One leaf block: its text, and what is known about its surroundings."""
    parts: list[str] = field(default_factory=list)
    surroundings: frozenset[str] = frozenset()
    linked: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


@dataclass
class Opened:
    """An open element: its tag, what it and all elements around it are called, and whether a link is among them."""
    tag: str
    names: frozenset[str] = frozenset()
    linked: bool = False

    def within(self, tag: str, names: frozenset[str]) -> "Opened":
        return Opened(tag, self.names if names <= self.names else self.names | names, self.linked or tag == "a")


def page_blocks(page: str) -> list[tuple[str, Block]]:
    """The blocks of a page that have text, in page order.

    Each open element carries the names of all around it, so the time grows with the page
    and not with the depth of its nesting.
    """
    open_, places = [Opened("")], {}
    blocks, at = [Block()], 0
    # Places of the open elements that are not inline, the innermost last.
    solid: list[int] = []

    def add(text: str) -> None:
        block = blocks[-1]
        if not block.parts and not text.strip():
            return
        if not block.parts:
            block.surroundings = open_[-1].names
        block.parts.append(text)
        if open_[-1].linked:
            block.linked += len(text)

    def close(depth: int) -> None:
        while len(open_) > depth:
            tag = open_.pop().tag
            places[tag].pop()
            if tag not in INLINE:
                solid.pop()

    # Nothing behind the last '>' is a tag; looking for its end there would cost a pass over the rest each time.
    last = page.rfind(">") + 1
    for found in _TOKEN.finditer(page, 0, last):
        add(page[at:found.start()])
        at = found.end()
        if at == last and _UNCLOSED.match(found.group()):
            at = len(page)
        closing, tag, attributes = found.group(2, 3, 4) if found.group(3) else found.group(5, 6, 7)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            add(" ")
        elif tag not in INLINE and blocks[-1].parts:
            blocks.append(Block())
        if (closing or tag in _SELF_CLOSING) and places.get(tag):
            depth = places[tag][-1]
            if closing or solid[-1] <= depth:
                close(depth)
        if not closing and tag not in VOID:
            words = (w for groups in _NAMES.findall(attributes) for w in re.split(r"[^a-z]+", "".join(groups).lower()))
            places.setdefault(tag, []).append(len(open_))
            if tag not in INLINE:
                solid.append(len(open_))
            open_.append(open_[-1].within(tag, frozenset([f"in {tag}", *(f"named {w}" for w in words if w)])))
    add(page[at:].partition("<!--")[0])
    return [(text, b) for b in blocks if b.parts and (text := b.text())]


def block_features(text: str, block: Block) -> list[str]:
    size = len(text.split())
    found = [*block.surroundings, "any", "short" if size < 4 else "middle" if size < 12 else "long"]
    if block.linked * 2 > len(text):
        found.append("linked")
    if text[-1] in ".!?…\"”":
        found.append("sentence")
    if "©" in text[:40]:
        found.append("copyright")
    return found


@dataclass
class BlockModel:
    """Weights of the two labels (other, main) per feature, and of label pairs."""
    features: dict[str, int]
    weights: np.ndarray
    pairs: np.ndarray

    def scores(self, blocks: list[tuple[str, Block]]) -> np.ndarray:
        return np.array([self.weights[[self.features[f] for f in block_features(*b) if f in self.features]].sum(axis=0)
                         for b in blocks])

    def labels(self, blocks: list[tuple[str, Block]]) -> list[int]:
        """The best label sequence (Viterbi)."""
        scores = self.scores(blocks).tolist()
        (a, b), (c, d) = self.pairs.tolist()
        other, main = scores[0]
        came = []
        for to_other, to_main in scores[1:]:
            came.append((int(main + c > other + a), int(main + d > other + b)))
            other, main = max(other + a, main + c) + to_other, max(other + b, main + d) + to_main
        path = [int(main > other)]
        for step in reversed(came):
            path.append(step[path[-1]])
        return path[::-1]


def fit_block_model(pages: list[str], rounds: int = 150) -> BlockModel:
    """Fits the model on labelled pages, whose article texts begin with ``MAIN_MARK``.

    Maximises the likelihood of the label sequences; all pages go through the forward
    and backward recursions together, block by block.
    """
    read = [page_blocks(p) for p in pages]
    truth = [[int(text.startswith(MAIN_MARK)) for text, _ in p] for p in read]
    named = [[block_features(text.removeprefix(MAIN_MARK), b) for text, b in p] for p in read]
    features = {f: i for i, f in enumerate(sorted({f for p in named for b in p for f in b}))}
    n, longest = len(read), max(map(len, read))
    x = np.zeros((longest, n, len(features)), dtype=np.float32)
    y, there = np.zeros((longest, n, 2)), np.zeros((longest, n, 1))
    for j, (labels, blocks) in enumerate(zip(truth, named)):
        for t, (label, found) in enumerate(zip(labels, blocks)):
            x[t, j, [features[f] for f in found]] = 1
            y[t, j, label] = there[t, j] = 1
    weights, pairs = np.zeros((len(features), 2)), np.zeros((2, 2))
    seen = np.einsum("tni,tnj->ij", y[:-1], y[1:])
    speed = [np.full_like(weights, 1e-6), np.full_like(pairs, 1e-6)]
    add = lambda a, axis: np.logaddexp(*np.moveaxis(a, axis, 0))
    for _ in range(rounds):
        s = x @ weights
        ahead, behind = np.zeros_like(s), np.zeros_like(s)
        ahead[0] = s[0]
        for t in range(1, longest):
            ahead[t] = np.where(there[t], add(ahead[t - 1][:, :, None] + pairs, 1) + s[t], ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            behind[t] = np.where(there[t + 1], add(pairs + (s[t + 1] + behind[t + 1])[:, None, :], 2), 0)
        total = add(ahead[-1], 1)[None, :, None]
        chance = np.exp(ahead + behind - total) * there
        joint = np.exp(ahead[:-1, :, :, None] + pairs + (s[1:] + behind[1:])[:, :, None, :] - total[..., None]) * there[1:, :, :, None]
        slopes = [np.einsum("tnf,tnj->fj", x, y - chance) - 0.5 * weights, seen - joint.sum(axis=(0, 1)) - 0.5 * pairs]
        for w, slope, past in zip((weights, pairs), slopes, speed):
            past += slope ** 2
            w += 0.5 * slope / np.sqrt(past)
    return BlockModel(features, weights, pairs)


def main_text(page: str | None, model: BlockModel) -> str:
    """The article of a page, one line per block; empty for a page without one."""
    blocks = page_blocks(page or "")
    if not blocks:
        return ""
    return "\n".join(text for (text, _), main in zip(blocks, model.labels(blocks)) if main)


def page_texts(pages: DataFrame, column: str = "html", out: str = "text", model: BlockModel | None = None) -> DataFrame:
    """Every row with the main text of its page in ``out``, which replaces a column of that name.

    The model defaults to one fitted on ``labelled_pages``. Null and empty pages, and
    pages without an article, have an empty text. Other columns, null or not, are kept.
    """
    model = model or fit_block_model(labelled_pages())
    kept = [c for c in pages.columns if c not in (column, out)]

    def extract(frames):
        for f in frames:
            yield f[kept].assign(**{out: [main_text(p, model) for p in f[column]]})

    source = pages.select(*kept, F.col(column).cast("string").alias(column))
    schema = source.drop(column).withColumn(out, F.lit("")).schema
    return source.mapInPandas(extract, schema)


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return page_texts(load(spark, root, "pages").select("page_id", "url", "html")).withColumn(
        "n_chars", F.length("text").cast("long"))

"""The main text of web pages, found by a graphical model over the page's elements.

Every block of a page is a node that either belongs to the main text or doesn't.  Tags,
class names and amounts of text speak for either state of a node, and potentials between
parent and child carry that over the tree: messages passed upward and then downward give
each node's exact probability.  The weights are trained on labelled pages.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.llm.batches import bound_batches
from geotrends.llm.page_samples import labelled_pages

TRAINING_PAGES = 1500
ROUNDS = 200
# Pages whose trees are solved together.
PAGES_AT_ONCE = 50

# Elements without readable text of their own, dropped with all they hold.
DROPPED = "script|style|title|noscript|template|svg|iframe|textarea|select|object|math"
# One comment, declaration, dropped element or tag.  A stray quote ends at the next tag end.
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<({DROPPED})(?=[\s/>])[^>]*(?:>|\Z).*?(?:</\1[^>]*(?:>|\Z)|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+(?:["'][^>]*)?)(?:>|\Z)""", re.S | re.I)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|data-content)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr area embed source track param".split())
EMPTY = frozenset("head br hr base link meta col".split())
# A start tag of each of these ends an open one of the listed kind, up to the element that holds them.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
TEXT = "#text"

SHARE_STEPS = np.array([0.01, 0.05, 0.2, 0.5, 0.8])
LINK_STEPS = np.array([0.01, 0.2, 0.5, 0.9])
LENGTH_STEPS = np.array([10, 40, 120, 400])


@dataclass
class Tree:
    """The blocks of one page in page order, from its body, which a page has with or without a tag for it.

    A run of text is a node below the element that holds it.
    """

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["body"])
    names: list[tuple[str, ...]] = field(default_factory=lambda: [()])
    labels: list[bool] = field(default_factory=lambda: [False])
    chars: list[int] = field(default_factory=lambda: [0])
    linked: list[int] = field(default_factory=lambda: [0])
    texts: list[str | None] = field(default_factory=lambda: [None])

    def add(self, parent: int, tag: str, names: tuple[str, ...] = (), label: bool | None = None,
            text: str | None = None, linked: int = 0) -> int:
        self.parents.append(parent)
        self.tags.append(tag)
        self.names.append(names)
        self.labels.append(self.labels[parent] if label is None else label)
        self.chars.append(len(text or ""))
        self.linked.append(min(linked, len(text or "")))
        self.texts.append(text)
        return len(self.parents) - 1


class PageReader:
    """Builds the tree of one page; end tags may be missing or misplaced, as on real pages."""

    def __init__(self, page: str):
        self.tree, self.open, self.counts = Tree(), [0], Counter()
        self.parts: list[str] = []
        self.linked, self.in_link = 0, False
        at = 0
        for found in MARKUP.finditer(page):
            if found.start() > at:
                self.text(page[at:found.start()])
            at = found.end()
            if found[3]:
                tag = found[3].lower()
                if tag in INLINE:
                    self.in_link = not found[2] if tag == "a" else self.in_link
                elif tag in ("html", "body"):
                    self.flush()
                    names, label = self.marks(found[4])
                    self.tree.names[0] += names
                    self.tree.labels[0] = self.tree.labels[0] if label is None else label
                elif found[2]:
                    self.end(tag)
                else:
                    self.start(tag, found[4])
        self.text(page[at:])
        self.flush()

    def text(self, part: str) -> None:
        part = entities.unescape(part) if "&" in part else part
        self.parts.append(part)
        self.linked += len(part) if self.in_link else 0

    def flush(self) -> None:
        """End the current run of text."""
        line = " ".join("".join(self.parts).split())
        if line:
            self.tree.add(self.open[-1], TEXT, text=line, linked=self.linked)
        self.parts, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.parts.append(" ")
            return
        self.flush()
        if tag in EMPTY:
            return
        if self.tree.tags[self.open[-1]] == "p":
            self.close(len(self.open) - 1)
        ended, within = ENDS.get(tag, ((), ()))
        if any(self.counts[e] for e in ended):
            for place in range(len(self.open) - 1, 0, -1):
                met = self.tree.tags[self.open[place]]
                if met in within:
                    break
                if met in ended:
                    self.close(place)
                    break
        names, label = self.marks(attributes)
        self.open.append(self.tree.add(self.open[-1], tag, names, label))
        self.counts[tag] += 1

    def marks(self, attributes: str) -> tuple[tuple[str, ...], bool | None]:
        """The words of an element's names, and its label if it has one."""
        names, label = (), None
        for name, value in ATTRIBUTE.findall(attributes) if "=" in attributes else ():
            if name.lower() == "data-content":
                label = "yes" in value
            else:
                names += tuple(part.lower() for part in NAME_PART.findall(value))
        return names, label

    def end(self, tag: str) -> None:
        self.flush()
        if self.counts[tag]:
            place = next(p for p in range(len(self.open) - 1, 0, -1) if self.tree.tags[self.open[p]] == tag)
            self.close(place)

    def close(self, place: int) -> None:
        for node in self.open[place:]:
            self.counts[self.tree.tags[node]] -= 1
        del self.open[place:]
        self.in_link = False


def read_page(page: str | None) -> Tree:
    """The tree of a page; a null page is an empty one."""
    return PageReader(page or "").tree


@dataclass
class Forest:
    """The trees of several pages as arrays, with the nodes of each depth together."""

    parents: np.ndarray
    levels: list[np.ndarray]
    # For each level, where the children of each parent start, and those parents.
    families: list[tuple[np.ndarray, np.ndarray]]
    kinds: np.ndarray
    # Pairs of a node and one of its features.
    nodes: np.ndarray
    features: np.ndarray


@dataclass
class BlockModel:
    """Weights of tags, names and amounts of text, and a table of parent and child states per tag."""

    tags: dict[str, int]
    names: dict[str, int]
    weights: np.ndarray
    pairs: np.ndarray

    @classmethod
    def untrained(cls, trees: list[Tree], least: int = 3) -> BlockModel:
        """Room for the tags and names that ``trees`` use at least ``least`` times."""
        met = [Counter(t for tree in trees for t in tree.tags), Counter(n for tree in trees for names in tree.names for n in names)]
        tags, names = ({value: i for i, value in enumerate(sorted(v for v, n in c.items() if n >= least), 1)} for c in met)
        steps = sum(len(s) + 1 for s in (SHARE_STEPS, LINK_STEPS, LENGTH_STEPS))
        return cls(tags, names, np.zeros(len(tags) + len(names) + 2 + 2 * steps), np.zeros((len(tags) + 1, 2, 2)))

    def forest(self, trees: list[Tree]) -> Forest:
        """Join trees and look up their features; unknown tags share one feature, unknown names have none."""
        sizes = np.array([len(t.parents) for t in trees])
        starts = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(trees)), sizes)
        parents = np.concatenate([np.array(t.parents) + s for t, s in zip(trees, starts)])
        parents[starts] = -1
        kinds = np.array([self.tags.get(tag, 0) for t in trees for tag in t.tags])
        amounts = np.array([[c for t in trees for c in t.chars], [c for t in trees for c in t.linked]], float)
        depth = np.zeros(len(parents), int)
        for node, parent in enumerate(parents.tolist()):
            if parent >= 0:
                depth[node] = depth[parent] + 1
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
        # Pages are read from the top, so children of one parent are neighbours in their level.
        firsts = [np.flatnonzero(np.diff(parents[level], prepend=-2)) for level in levels[1:]]
        families = [(first, parents[level[first]]) for level, first in zip(levels[1:], firsts)]
        for level, (first, above) in zip(reversed(levels[1:]), reversed(families)):
            amounts[:, above] += np.add.reduceat(amounts[:, level], first, axis=1)
        chars, linked = amounts
        is_text = np.array([text is not None for t in trees for text in t.texts])
        measured, first = [], len(self.tags) + 1
        for steps, values in ((SHARE_STEPS, chars / np.maximum(chars[starts][owner], 1)), (LINK_STEPS, linked / np.maximum(chars, 1)),
                              (LENGTH_STEPS, chars)):
            measured.append(first + np.searchsorted(steps, values) + is_text * (len(steps) + 1))
            first += 2 * (len(steps) + 1)
        named = np.array([(node, self.names[name] + first - 1) for node, names in enumerate(n for t in trees for n in t.names)
                          for name in set(names) if name in self.names], int).reshape(-1, 2)
        every = np.arange(len(parents))
        return Forest(parents, levels, families, kinds, np.concatenate([every] * 4 + [named[:, 0]]), np.concatenate([kinds, *measured, named[:, 1]]))

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Each node's probability of both states, and of all four states with its parent."""
        parents, pairs = forest.parents, self.pairs[forest.kinds]
        own = np.zeros((len(parents), 2))
        own[:, 1] = np.bincount(forest.nodes, self.weights[forest.features], len(parents))
        below, upward = own.copy(), np.zeros_like(own)
        for level, (first, above) in zip(reversed(forest.levels[1:]), reversed(forest.families)):
            joint = pairs[level] + below[level][:, None, :]
            upward[level] = sent = np.logaddexp(joint[:, :, 0], joint[:, :, 1])
            below[above] += np.add.reduceat(sent, first)
        total, both = below.copy(), np.zeros((len(parents), 2, 2))
        for level in forest.levels[1:]:
            # All that the parent knows, but for what this child told it.
            rest = total[parents[level]] - upward[level]
            both[level] = joint = pairs[level] + rest[:, :, None] + below[level][:, None, :]
            total[level] = np.logaddexp(joint[:, 0], joint[:, 1])
        mass = np.logaddexp(total[:, 0], total[:, 1])
        state, both = np.exp(total - mass[:, None]), np.exp(both - mass[:, None, None])
        both[forest.levels[0]] = 0
        return state, both

    def main_texts(self, pages: list[str | None]) -> list[list[str]]:
        """The blocks of main text of each page, in page order."""
        trees = [read_page(page) for page in pages]
        if not trees:
            return []
        likely = self.marginals(self.forest(trees))[0][:, 1] > 0.5
        ends = np.cumsum([len(t.parents) for t in trees])
        return [[text for text, kept in zip(t.texts, likely[end - len(t.parents):end].tolist()) if kept and text]
                for t, end in zip(trees, ends)]


def train(pages: list[str], rounds: int = ROUNDS, penalty: float = 0.1) -> BlockModel:
    """Fit a model to labelled pages by the gradient of their likelihood (Adam steps).

    Labels are ``data-content`` attributes, as :mod:`geotrends.llm.page_samples` describes.
    """
    trees = [read_page(page) for page in pages]
    model = BlockModel.untrained(trees)
    forest = model.forest(trees)
    labels = np.array([label for t in trees for label in t.labels], int)
    child = np.concatenate(forest.levels[1:])
    truth = np.zeros((len(labels), 2, 2))
    truth[child, labels[forest.parents[child]], labels[child]] = 1
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (model.weights, model.pairs)]
    for step in range(1, rounds + 1):
        state, both = model.marginals(forest)
        gap = labels - state[:, 1]
        slopes = [np.bincount(forest.features, gap[forest.nodes], len(model.weights)), np.zeros_like(model.pairs)]
        for kind in np.ndindex(2, 2):
            slopes[1][:, *kind] = np.bincount(forest.kinds, (truth - both)[:, *kind], len(model.pairs))
        for values, slope, (mean, square) in zip((model.weights, model.pairs), slopes, moments):
            slope -= penalty * values
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            values += 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


@cache
def default_model() -> BlockModel:
    """The model trained on the library's own labelled pages."""
    return train(labelled_pages(TRAINING_PAGES))


def extract_text(pages: DataFrame, html: str = "html", model: BlockModel | None = None) -> DataFrame:
    """Add ``text``, the main text of every page, and ``n_chars``, its code points.

    Blocks are joined by empty lines; white space within a block becomes one
    space, and character references are decoded.  Null and empty pages, and pages
    without a main text, give an empty text.  A page without any tags is read as
    one block.  Columns named ``text`` or ``n_chars`` are replaced.
    """
    bound_batches(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(model or default_model())

    @F.arrow_udf("string")
    def main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for at in range(0, len(batch), PAGES_AT_ONCE):
                found += shared.value.main_texts(batch.slice(at, PAGES_AT_ONCE).to_pylist())
            yield pa.array(["\n\n".join(blocks) for blocks in found], pa.string())

    return pages.withColumn("text", main_text(F.col(html).cast("string"))).withColumn("n_chars", F.length("text").cast("long"))


def extract_text_job(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page under ``base``."""
    return extract_text(spark.read.parquet(f"{base}/pages.parquet")).select("page_id", "url", "text", "n_chars")

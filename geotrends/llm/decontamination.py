"""Benchmark passages inside documents, found by one automaton over word windows."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.llm.batches import bound_batches, free_worker
from geotrends.sources import work_root

WINDOW_WORDS = 13
# Benchmark characters in one automaton (about 100 bytes of memory each at
# most); a larger benchmark takes one pass over the documents per this many.
PART_CHARS = 4_000_000
# Words are digits, ASCII letters (lower-cased) and everything beyond ASCII.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
RESULT = ("struct<n_words:long,n_hit:long,items:array<string>,words:array<struct<start:long,end:long>>,"
          "spans:array<struct<start:long,end:long>>>")


def words_of(text: bytes | None) -> list[bytes]:
    """The normalised words of a text; none for null."""
    return (text or b"").translate(FOLD).split()


class PassageIndex:
    """An Aho-Corasick automaton whose letters are the words of the benchmark.

    Every benchmark word gets one character, so that a window of words is a
    short string and a match gives word positions directly.
    """

    def __init__(self, items: list[tuple[str | None, bytes | None]], window_words: int = WINDOW_WORDS):
        self.letters: dict[bytes, str] = {}
        owners: dict[str, set[str]] = defaultdict(set)
        for item, text in items:
            words = words_of(text)
            for word in words:
                # Characters start at 1 and pass over the surrogates.
                n = len(self.letters) + 1
                self.letters.setdefault(word, chr(n if n < 0xD800 else n + 0x800))
            line = "".join(self.letters[w] for w in words)
            for at in range(max(1, len(line) - window_words + 1) if line else 0):
                owners[line[at:at + window_words]].update([] if item is None else [item])
        self.automaton = ahocorasick.Automaton()
        for window, ids in owners.items():
            self.automaton.add_word(window, (len(window), tuple(ids)))
        self.automaton.make_automaton()
        self.empty = not owners
        # No window holds a word that the benchmark lacks, so only runs of known words can match.
        self.known_runs = re.compile("[^\0]{%d,}" % min(map(len, owners), default=1))

    def search(self, text: bytes | None, earlier: dict | None = None) -> dict:
        """The text's word count, hit words, items met, and the hits as ranges of words and of characters.

        ``earlier`` is the result of another index for the same text, to be added to.
        """
        words = words_of(text)
        matches = []
        if words and not self.empty:
            get = self.letters.get
            line = "".join([get(w, "\0") for w in words])
            matches = [m for run in self.known_runs.finditer(line) for m in self.automaton.iter(line, *run.span())]
        if not matches and not (earlier and earlier["words"]):
            return {"n_words": len(words), "n_hit": 0, "items": [], "words": [], "spans": []}
        edges = np.zeros(len(words) + 1, np.int64)
        items: set[str] = set(earlier["items"]) if earlier else set()
        for run in earlier["words"] if earlier else []:
            edges[run["start"]] += 1
            edges[run["end"]] -= 1
        for last, (size, ids) in matches:
            edges[last + 1 - size] += 1
            edges[last + 1] -= 1
            items.update(ids)
        hit = np.cumsum(edges[:-1]) > 0
        runs = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]))).reshape(-1, 2)
        return {"n_words": len(words), "n_hit": int(hit.sum()), "items": sorted(items), "words": ranges(runs),
                "spans": ranges(character_runs(text, runs)) if len(runs) else []}


def ranges(runs: np.ndarray) -> list[dict]:
    return [{"start": a, "end": b} for a, b in runs.tolist()]


def character_runs(text: bytes, runs: np.ndarray) -> np.ndarray:
    """Half-open ranges of words as ranges of characters in the original text."""
    places = np.array([m.span() for m in re.finditer(rb"[^ ]+", text.translate(FOLD))])
    # A character starts at every byte that doesn't continue one.
    before = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return np.stack([before[places[runs[:, 0], 0]], before[places[runs[:, 1] - 1, 1]]], axis=1)


def mark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window_words: int = WINDOW_WORDS, part_chars: int = PART_CHARS) -> DataFrame:
    """Add ``passages`` to every document: ``n_words``, ``n_hit``, ``items`` and ``spans``.

    A word is hit if it lies inside ``window_words`` consecutive words of a
    benchmark item, or inside the whole item where that is shorter.  Null and
    empty texts have no words on either side; an item without an id marks words
    but isn't listed.  Repeated items count once.  A column of ``docs`` named
    ``passages`` is replaced.

    The benchmark is the small side: its size is measured, and the automaton
    that each task holds covers at most about ``part_chars`` of it.  A larger one takes
    several passes, each written before the next, so that no task holds two automata.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text <> ''")
    parts = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // part_chars))
    bound_batches(docs.sparkSession)
    work_root(docs.sparkSession)
    found, earlier = docs, F.lit(None).cast(RESULT)
    for part in range(parts):
        found = found.checkpoint() if part else found
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).distinct().collect()
        index = docs.sparkSession.sparkContext.broadcast([(r.id, r.text.encode()) for r in rows])
        found, earlier = found.withColumn("passages", _search_udf(index, window_words)(F.col(text), earlier)), F.col("passages")
    return found


def _search_udf(items, window_words: int):
    @F.arrow_udf(RESULT)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        free_worker()
        index = PassageIndex(items.value, window_words)
        run = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                          ("words", run), ("spans", run)])
        for texts, earlier in batches:
            found = [index.search(x.as_py(), e.as_py()) for x, e in zip(texts.cast(pa.binary()), earlier)]
            yield pa.array(found, kind)

    return search


def is_contaminated(passages: str = "passages") -> Column:
    """Whether at least a twentieth of a document's words, and at least one, lie in benchmark passages."""
    return (F.col(f"{passages}.n_hit") > 0) & (20 * F.col(f"{passages}.n_hit") >= F.col(f"{passages}.n_words"))


def contamination_job(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document under ``base`` that repeat benchmark passages, and the items they come from."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = mark_passages(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    return found.select(
        "doc_id", "passages.n_words", "passages.n_hit", F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))

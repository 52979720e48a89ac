"""Draw the documents that read most like a target text, by the word runs that both use.

Every run of one or two words is a feature; its CRC-32 gives one of a fixed number
of buckets.  A bucket gains weight by how much more often the target uses it, and
documents are drawn by their mean weight plus seeded noise (the Gumbel trick, which
draws without replacement in proportion to the exponent of the weight).
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geotrends.llm.batches import bound_batches
from geotrends.llm.decontamination import FOLD
from geotrends.sources import work_root

BUCKETS = 10_000
RUN_WORDS = 2
LEAST_WORDS = 20
SHARE_PERCENT = 25
SEED = 7
# Longer words are named by a number in the automaton, which has a node for every letter.
LONGEST_WORD = 64
LONG_WORD = re.compile(f"[^ ]{{{LONGEST_WORD + 1},}}")


def _zero_byte_tables() -> list[np.ndarray]:
    """For each power of two, what that many zero bytes make of a CRC-32, by its four bytes."""
    step = np.array([zlib.crc32(bytes([i ^ 255])) ^ 0xFF000000 for i in range(256)], np.uint32)
    places = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    tables = [(places >> 8) ^ step[places & 255]]
    while len(tables) < 32:
        tables.append(_moved(tables[-1], tables[-1]))
    return tables


def _moved(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def _short_tables() -> np.ndarray:
    """The same for every length up to that of the longest usual word, in one row for each of the four bytes."""
    table = [np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)]
    for _ in range(LONGEST_WORD):
        table.append(_moved(ZERO_BYTES[0], table[-1]))
    return np.stack(table, axis=1).reshape(4, -1)


ZERO_BYTES = _zero_byte_tables()
SHORT = _short_tables()


def joined_crc(left: np.ndarray, right: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of joined texts, from the CRC-32 of both parts and the length of the right one."""
    if right_bytes.max(initial=0) <= LONGEST_WORD:
        row, parts = right_bytes.astype(np.intp) * 256, left.astype("<u4")[:, None].view(np.uint8).T
        return right ^ SHORT[0][row + parts[0]] ^ SHORT[1][row + parts[1]] ^ SHORT[2][row + parts[2]] ^ SHORT[3][row + parts[3]]
    for bit in range(int(right_bytes.max()).bit_length()):
        left = np.where(right_bytes >> bit & 1, _moved(ZERO_BYTES[bit], left), left)
    return left ^ right


class WordDictionary:
    """An automaton over the distinct words of some texts; each word carries its CRC-32 and length.

    Words stand between two spaces, so that only whole ones are found.
    """

    def __init__(self, texts: list[bytes | None]):
        self.long_words: dict[str, str] = {}
        # One character per byte, so that lengths are those of the UTF-8 text.
        self.lines = [LONG_WORD.sub(self._name, (t or b"").translate(FOLD).decode("latin-1")) for t in texts]
        words = set().union(*(line.split(" ") for line in self.lines)) - {""}
        names = {name: word for word, name in self.long_words.items()}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, word in enumerate(words):
            self.automaton.add_word(f" {word} ", number)
        stored = [names.get(word, word).encode("latin-1") for word in words]
        self.crc, self.bytes = (np.fromiter(map(f, stored), np.uint32, len(words)) for f in (zlib.crc32, len))
        self.before_space = joined_crc(self.crc, np.uint32(zlib.crc32(b" ")), np.ones(len(words), np.uint32))
        if words:
            self.automaton.make_automaton()

    def _name(self, word: re.Match) -> str:
        return self.long_words.setdefault(word[0], f"!{len(self.long_words)}")

    def features(self, run_words: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each text's number of words, and the bucket of every run of up to ``run_words`` words."""
        for line in self.lines:
            if not line.strip(" "):
                yield 0, np.zeros(0, np.int64)
                continue
            found = np.fromiter((number for _, number in self.automaton.iter(f" {line} ")), np.int64)
            runs, parts = self.crc[found], []
            for size in range(1, run_words + 1):
                parts.append(runs % buckets)
                if size == len(found):
                    break
                # Longer runs end one word later; the words before them are joined with a space.
                heads = self.before_space[found[:-1]] if size == 1 else \
                    joined_crc(runs[:-1], np.uint32(zlib.crc32(b" ")), np.ones(len(runs) - 1, np.uint32))
                runs = joined_crc(heads, self.crc[found[size:]], self.bytes[found[size:]])
            yield len(found), np.concatenate(parts).astype(np.int64)


def feature_counts(texts: DataFrame, text: str = "text", run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall in each bucket.  Every task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            words = WordDictionary(batch.column(0).cast(pa.binary()).to_pylist())
            for _, found in words.features(run_words, buckets):
                np.add.at(total, found, 1)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bucket", "features"])

    bound_batches(texts.sparkSession)
    rows = texts.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, features long")
    total = np.zeros(buckets, np.int64)
    for bucket, features in rows.groupBy("bucket").agg(F.sum("features")).collect():
        total[bucket] = features
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more often the target uses each bucket, with one added to every count."""
    size, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(gains: np.ndarray, run_words: int = RUN_WORDS):
    """A function of a text column: its words, its features, and their mean gain, rounded down."""

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weight_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [(words, len(found), int(gains[found].sum()) // max(len(found), 1))
                    for words, found in WordDictionary(texts.cast(pa.binary()).to_pylist()).features(run_words, len(gains))]
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    return weight_of


def seeded_noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from the SHA-256 of the seed and the id; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    place = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(place)))


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
             share_percent: int = SHARE_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank, n_words)`` for every document.

    ``rank`` counts from 1 over the drawn documents, best first and smaller ids
    first among equal scores, and is null for all others.  Drawn are
    ``share_percent`` of the documents with at least ``least_words`` words.
    Null and empty texts have no features, weight 0, and are never drawn.  An
    empty target leaves the weights to the documents' own counts.  Repeated rows
    count and are ranked each.  Other columns are ignored.

    Scores are whole numbers within a range that the noise and the gains bound.
    Ranks are therefore counted per score and then added up, not found by one
    global sort; the noise spreads documents of equal weight over many scores.
    """
    work_root(docs.sparkSession)
    gains = bucket_gains(feature_counts(docs, text), feature_counts(target, target_text))
    weighed = docs.select(F.col(doc_id).alias("doc_id"), weigh(gains)(F.col(text).cast("string")).alias("found"))
    scored = (weighed.select("doc_id", "found.*")
              .withColumn("score", F.col("weight") + seeded_noise(F.col("doc_id"), seed)).checkpoint())
    able = F.col("n_words") >= least_words
    counts = scored.where(able).groupBy("score").agg(F.count("*").alias("ties"))
    drawn = (counts.agg(F.sum("ties")).first()[0] or 0) * share_percent // 100
    better = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = counts.select("score", F.coalesce(F.sum("ties").over(better), F.lit(0)).alias("ahead"))
    place = F.row_number().over(Window.partitionBy("score", able).orderBy("doc_id")) + F.col("ahead")
    return (scored.join(ahead, "score", "left").withColumn("place", place)
            .select("doc_id", "n_features", "weight", "score",
                    F.when(able & (F.col("place") <= drawn), F.col("place")).alias("rank"), "n_words"))


def resample_job(spark: SparkSession, base: str) -> DataFrame:
    """Documents under ``base`` drawn towards the text of the benchmark table."""
    return resample(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))

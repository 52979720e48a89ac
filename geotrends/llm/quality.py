"""Document quality by quadratic discriminant analysis of text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.llm.batches import bound_batches
from geotrends.llm.sampling import bounded_sample, split_remainder

ROWS_PER_CLASS = 4000
SHRINKAGE = 0.1
KEEP_SCORE = 0.7
STATISTICS = ["bytes", "word_length", "letters", "capitals", "digits", "marks", "marked_words", "bare_marks",
              "distinct_words", "echoed_words", "repeated_lines"]
# Kind of each byte: 0 other, 1 small letter or part of a non-ASCII one, 2 capital, 3 digit, 4 white space.
KINDS = np.zeros(256, np.uint8)
KINDS[97:123] = KINDS[128:] = 1
KINDS[65:91], KINDS[48:58], KINDS[9:14], KINDS[32] = 2, 3, 4, 4
WORD_MARKS = b"!#$%&*+/<=>@\\^_`{|}~"


def statistics(text: bytes | None) -> np.ndarray:
    """The values named in ``STATISTICS`` for a whole text: logs of sizes, square roots of shares.

    The roots and logs bring the skewed shares closer to the normal
    distribution that the discriminant assumes.  An empty or null text has
    zeros throughout.
    """
    text = text or b""
    words = text.split()
    if not words:
        return np.zeros(len(STATISTICS))
    kinds = np.bincount(KINDS, np.bincount(np.frombuffer(text, np.uint8), minlength=256))
    solid, letters, n = len(text) - kinds[4], kinds[1] + kinds[2], len(words)
    lines = [x for x in text.split(b"\n") if x.strip()]
    endings = bytes(w[-1] for w in words)
    marked = n - len(endings.translate(None, WORD_MARKS))
    bare = sum(not w.strip(WORD_MARKS) for w in set(words) if w[-1] in WORD_MARKS and len(w) < 4)
    shares = [letters / solid, kinds[2] / max(letters, 1), kinds[3] / solid, kinds[0] / solid, marked / n, bare / n,
              np.log1p(len(set(words))) / np.log1p(n), sum(map(bytes.__eq__, words, words[1:])) / n,
              1 - len(set(lines)) / len(lines)]
    return np.concatenate([[np.log1p(len(text)), np.log(solid / n)], np.sqrt(shares)])


@dataclass
class Discriminant:
    """Two normal densities, held as means, inverse Cholesky factors and log constants."""

    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        logs = [c - 0.5 * (((values - m) @ w.T) ** 2).sum(axis=1)
                for m, w, c in zip(self.means, self.whiten, self.constants)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def train(values: np.ndarray, good: np.ndarray, priors: tuple[float, float], shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit both classes; each covariance is drawn towards the diagonal of the pooled one.

    ``priors`` are the shares of class 0 and class 1 where the values come from.
    """
    classes = [values[~good], values[good]]
    pooled = np.diag(sum(((x - x.mean(0)) ** 2).sum(0) for x in classes) / len(values) + 1e-6)
    means, whiten, constants = [], [], []
    for rows, prior in zip(classes, priors):
        spread = (rows - rows.mean(0)).T @ (rows - rows.mean(0)) / len(rows)
        factor = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * pooled)
        means.append(rows.mean(0))
        whiten.append(np.linalg.inv(factor))
        constants.append(np.log(prior) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(whiten), np.array(constants))


def text_statistics(text: Column) -> Column:
    """Column form of :func:`statistics`."""

    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([statistics(x.as_py()) for x in texts.cast(pa.binary())], pa.list_(pa.float64()))

    return measure(text)


def label_counts(labelled: DataFrame, label: str = "quality") -> dict[int, int]:
    """How many rows have label 0 and label 1."""
    kind = F.col(label).cast("int")
    return {r.label: r["count"] for r in labelled.where(kind.isin(0, 1)).groupBy(kind.alias("label")).count().collect()}


def fit(labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
        per_class: int = ROWS_PER_CLASS, counts: dict[int, int] | None = None) -> Discriminant | None:
    """Fit on at most ``per_class`` rows of label 0 and of label 1; None unless both have rows.

    How likely each label is beforehand follows from its count over all rows, or
    from ``counts`` where ``labelled`` is itself a sample.
    """
    counts = label_counts(labelled, label) if counts is None else counts
    rows = labelled.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"), F.col(text).alias("text"))
    picked = (bounded_sample(rows.where("label in (0, 1)"), "label", "key", per_class)
              .select("label", text_statistics(F.col("text")).alias("values")).toPandas())
    if picked["label"].nunique() < 2:
        return None
    return train(np.stack(picked["values"].to_list()), picked["label"].to_numpy() == 1,
                 (counts[0] / (counts[0] + counts[1]), counts[1] / (counts[0] + counts[1])))


def score(docs: DataFrame, model: Discriminant | None, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every row, from its whole text.

    A null text scores like an empty one.  Without a model every score is 0.5.
    A column of ``docs`` named ``score`` is replaced.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = np.array([statistics(x.as_py()) for x in texts.cast(pa.binary())]).reshape(-1, len(STATISTICS))
            yield pa.array(shared.value.scores(values) if shared.value else np.full(len(values), 0.5))

    return docs.withColumn("score", rate(F.col(text)))


def quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document under ``base``; a quarter of them is held out of training.

    Labels come from the labels table; a document with labels of both kinds is left out of training.
    """
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    held_out = split_remainder("doc_id", 4) == 2
    labels = (spark.read.parquet(f"{base}/labels.parquet").where(~held_out).groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most and quality in (0, 1)"))
    picked = bounded_sample(labels, "quality", "doc_id", ROWS_PER_CLASS)
    counts = label_counts(docs.select("doc_id").join(labels, "doc_id"))
    # At most ROWS_PER_CLASS ids of each label, so the texts need not be shuffled to meet them.
    model = fit(docs.join(F.broadcast(picked.select("doc_id", "quality")), "doc_id"), counts=counts)
    return (score(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")))

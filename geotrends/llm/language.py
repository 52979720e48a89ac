"""Language identification with a convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.llm.batches import bound_batches, free_worker
from geotrends.llm.sampling import bounded_sample, split_remainder

UNDETERMINED = "und"
WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 12
EMBEDDING = 8
STEP = WINDOW - max(WIDTHS) + 1
# Windows scored at once, which bounds the memory that a very long text takes.
WINDOW_BLOCK = 64
# Training texts per language, and the excerpts taken from all over each of them, in characters.
TEXTS_PER_LANGUAGE = 1500
EXCERPTS, EXCERPT_CHARS = 5, 150
LETTER = regex.compile(r"\p{L}")


@dataclass
class ByteNetwork:
    """Byte embeddings, filters of several widths, max pooling and a softmax layer."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Responses of every filter at every place, and the largest per window."""
        places = np.lib.stride_tricks.sliding_window_view(windows, max(WIDTHS), axis=1)
        patches = self.embedding[places].reshape(-1, max(WIDTHS) * EMBEDDING)
        found = (patches @ self.filters).reshape(len(windows), -1, self.filters.shape[1])
        return found, np.maximum(found.max(axis=1) + self.bias, 0)

    def classifier(self) -> Callable[[str], np.ndarray]:
        """The probability of each language for a whole text: the mean over its windows.

        A filter's response is a sum over the bytes it covers, so the first
        and the second two bytes are looked up as pairs, not multiplied out.
        """
        each = np.einsum("be,ief->ibf", self.embedding, self.filters.reshape(max(WIDTHS), EMBEDDING, -1))
        first, second = ((each[i][:, None] + each[i + 1]).reshape(1 << 16, -1) for i in (0, 2))

        def classify(text: str) -> np.ndarray:
            windows, total = windows_of(text), np.zeros(len(self.languages))
            for at in range(0, len(windows), WINDOW_BLOCK):
                block = windows[at:at + WINDOW_BLOCK].astype(np.intp)
                pairs = block[:, :-1] << 8 | block[:, 1:]
                found = first.take(pairs[:, :-2], axis=0)
                found += second.take(pairs[:, 2:], axis=0)
                hidden = np.maximum(found.max(axis=1) + self.bias, 0)
                total += softmax(hidden @ self.out + self.out_bias).sum(axis=0)
            return total / len(windows)

        return classify


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def windows_of(text: str) -> np.ndarray:
    """The text's bytes, ASCII letters lower-cased, as windows that share the width of a filter."""
    raw = text.encode("utf-8", "replace").lower()
    count = max(1, -(-(len(raw) - (WINDOW - STEP)) // STEP))
    padded = np.frombuffer(raw.ljust(count * STEP + WINDOW - STEP, b"\0"), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP]


def train(texts: list[str], languages: list[str], steps: int = 600, batch: int = 128, rate: float = 0.01,
          seed: int = 0) -> ByteNetwork:
    """Fit the network on labelled excerpts with Adam and a falling rate; pieces of random length teach it short texts."""
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages])
    raw = [np.frombuffer(t.encode("utf-8", "replace").lower(), np.uint8) for t in texts]
    by_label = [np.flatnonzero(label == i) for i in range(len(names))]
    rng = np.random.default_rng(seed)
    width, n_filters = max(WIDTHS), FILTERS * len(WIDTHS)
    # A narrow filter keeps zero weights beyond its width.
    inside = np.repeat(np.arange(width)[:, None] < np.repeat(WIDTHS, FILTERS), EMBEDDING, axis=0)
    net = ByteNetwork(
        names, rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        (rng.normal(0, 0.3, (width * EMBEDDING, n_filters)) * inside).astype(np.float32),
        np.zeros(n_filters, np.float32), rng.normal(0, 0.1, (n_filters, len(names))).astype(np.float32),
        np.zeros(len(names), np.float32))
    weights = [net.embedding, net.filters, net.bias, net.out, net.out_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        picked = np.array([rng.choice(by_label[i]) for i in rng.integers(0, len(names), batch)])
        windows = np.zeros((batch, WINDOW), np.uint8)
        for i, row in enumerate(picked):
            size = min(len(raw[row]), WINDOW if i % 2 else int(rng.integers(12, WINDOW)))
            start = int(rng.integers(0, len(raw[row]) - size + 1))
            windows[i, :size] = raw[row][start:start + size]
        found, hidden = net.pooled(windows)
        error = softmax(hidden @ net.out + net.out_bias)
        error[np.arange(batch), label[picked]] -= 1
        error /= batch
        back = (error @ net.out.T) * (hidden > 0)
        # Only the place with the largest response of a filter has a gradient.
        best = found.argmax(axis=1)
        octets = windows[np.arange(batch)[:, None, None], best[:, :, None] + np.arange(width)]
        patches = net.embedding[octets].reshape(batch, n_filters, -1)
        to_bytes = (back[:, :, None] * net.filters.T).reshape(-1, EMBEDDING)
        gradient = np.stack([np.bincount(octets.ravel(), to_bytes[:, i], 256) for i in range(EMBEDDING)], axis=1)
        slopes = [gradient, np.einsum("bf,bfk->kf", back, patches) * inside, back.sum(0), hidden.T @ error, error.sum(0)]
        for weight, slope, (mean, square) in zip(weights, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            weight -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return net


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
        per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork | None:
    """Train on at most ``per_language`` texts of each language; None if no text has a letter and a label.

    Excerpts come from places all over a text, however long it is.  Where there are
    more than a thousand languages, the most frequent ones are learned.
    """
    rows = labelled.select(F.col(doc_id).alias("key"), F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    room = F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1
    excerpts = F.array(*[F.substr("text", (F.pmod(F.xxhash64("key", F.lit(i)), room) + 1).cast("int"), F.lit(EXCERPT_CHARS)) for i in range(EXCERPTS)])
    picked = (bounded_sample(rows, "lang", "key", per_language)
              .select("lang", F.explode(F.array_distinct(excerpts)).alias("text")).where(F.col("text").rlike(r"\p{L}"))
              .orderBy("lang", "text").toArrow())
    if not picked.num_rows:
        return None
    return train(picked["text"].to_pylist(), picked["lang"].to_pylist())


def identify(docs: DataFrame, network: ByteNetwork | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the prediction's probability) to every row.

    The whole text is read, in windows.  A text that is null or has no letter
    gets ``und`` and score 0, as does every text where ``network`` is None.
    Columns of ``docs`` with the result's names are replaced.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        free_worker()
        net = shared.value
        classify = net and net.classifier()
        for texts in batches:
            names, scores = [], []
            for item in texts:
                value = item.as_py()
                if net is None or not value or not LETTER.search(value):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                odds = classify(value)
                names.append(net.languages[int(odds.argmax())])
                scores.append(float(odds.max()))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    found = docs.withColumn("_language", predict(F.col(text)))
    return found.withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}).drop("_language")


def language_id_job(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document under ``base``; a quarter of them is held out of training."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    held_out = split_remainder("doc_id", 4) == 2
    network = fit(docs.where(~held_out))
    return (identify(docs.select("doc_id", "text"), network)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))

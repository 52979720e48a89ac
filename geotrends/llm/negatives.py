"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Vectors are grouped by length, and each group keeps, per coordinate, a sorted list of its
unit vectors.  A score that has to be reached allows only a range of values in every
coordinate, so the ranges of an anchor's largest coordinates are looked up in the lists
and intersected before any exact product is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geotrends.sources import work_root

POSITIVES = 5
NEGATIVES = 10
# A negative scores within these percentages of its positive.
BAND_PERCENT = (30, 90)
SCALE = 256
# Lengths within a group differ by this factor at most.
LENGTH_STEP = 1.1
# Components in one block of vectors, which bounds a task's memory (8 bytes each, and their sorted lists).
BLOCK_VALUES = 1 << 20
FOCUS = 3


@dataclass
class LengthGroup:
    """Vectors of similar length, with sorted lists of the values in each coordinate."""

    ids: np.ndarray
    vectors: np.ndarray

    def __post_init__(self):
        self.lengths = np.sqrt((self.vectors.astype(float) ** 2).sum(axis=1))
        self.unit = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        # Whole numbers up to 2^53 are exact as floats, which multiply faster.
        self.exact_floats = self.lengths.max(initial=0) ** 2 < 1 << 52
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sorted_list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows in order of one coordinate of their unit vectors, and its values in that order."""
        if coordinate not in self.lists:
            order = np.argsort(self.unit[:, coordinate], kind="stable")
            self.lists[coordinate] = order, self.unit[order, coordinate]
        return self.lists[coordinate]

    def feasible(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """Rows whose product with ``anchor`` can reach ``least``, as far as lengths and focus coordinates tell."""
        length, everything = np.sqrt((anchor.astype(float) ** 2).sum()), np.arange(len(self.ids))
        if not length or not len(everything) or least == -np.inf:
            return everything
        # A high score needs a small angle; the longest vector of the group needs the smallest cosine.
        reach = self.lengths.max() if least > 0 else self.lengths.min()
        if not reach:
            return everything if least <= 0 else everything[:0]
        cosine = least / (length * reach) - 1e-9
        if cosine > 1:
            return everything[:0]
        if cosine <= -1:
            return everything
        angle, met = np.arccos(cosine), np.zeros(len(everything), np.uint8)
        focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
        for coordinate in focus:
            own = np.arccos(np.clip(anchor[coordinate] / length, -1, 1))
            order, values = self.sorted_list(int(coordinate))
            low, high = np.cos(min(np.pi, own + angle)) - 1e-9, np.cos(max(0.0, own - angle)) + 1e-9
            met[order[np.searchsorted(values, low):np.searchsorted(values, high, "right")]] += 1
        # The zero vector has no direction and scores 0.
        return np.flatnonzero((met == len(focus)) | ((self.lengths == 0) & (least <= 0)))

    def scores(self, anchor: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact products of ``anchor`` with some rows."""
        if self.exact_floats and (anchor.astype(float) ** 2).sum() < 1 << 52:
            return (self.vectors[rows].astype(float) @ anchor.astype(float)).astype(np.int64)
        return self.vectors[rows] @ anchor


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, best first; ties by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return places[np.lexsort((ids[places], -scores[places]))][:count]


def positives_in(group: LengthGroup, anchor_id: int, anchor: np.ndarray, count: int) -> Iterator[tuple[int, int]]:
    """The best rows of a group that holds the anchor's label, as ids with scores."""
    # The longest rows give a first score to beat.
    first = np.argsort(-group.lengths, kind="stable")[:count * 8]
    first = first[group.ids[first] != anchor_id]
    known = group.scores(anchor, first)
    least = np.partition(known, -count)[-count] if len(known) >= count else -np.inf
    rows = group.feasible(anchor, least)
    rows = rows[group.ids[rows] != anchor_id]
    scores = group.scores(anchor, rows)
    for place in best(scores, group.ids[rows], count):
        yield int(group.ids[rows[place]]), int(scores[place])


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal size as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)


def usable_rows(vectors: DataFrame, vec_id: str, vector: str, label: str, scale: int) -> DataFrame:
    """``(vec_id, label, vector)`` with components as whole numbers; rows that can't take part are left out."""
    stored = F.col(vector).cast("array<double>")
    finite = F.forall(stored, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(finite & F.col(label).isNotNull() & F.col(vec_id).isNotNull())
            .select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
                    F.transform(stored, lambda x: F.floor(x * scale)).alias("vector")))


def in_blocks(rows: DataFrame, name: str, sizes: DataFrame, by: list[str]) -> DataFrame:
    """Deal the rows of every group to as many blocks as its size asks for."""
    counted = rows.join(F.broadcast(sizes), by)
    return counted.withColumn(name, F.pmod(F.xxhash64("vec_id", "label"), F.col(f"{name}s"))).drop(f"{name}s")


def block_counts(rows: DataFrame, name: str, by: list[str]) -> DataFrame:
    """How many blocks each group of vectors needs, so that none holds more than about ``BLOCK_VALUES`` components."""
    values = F.count("*") * F.greatest(F.first("dimensions"), F.lit(1))
    return rows.groupBy(by).agg(F.ceil(values / BLOCK_VALUES).alias(f"{name}s"))


def against_blocks(anchors: DataFrame, rows: DataFrame, search, schema: str) -> DataFrame:
    """Run ``search`` on every pair of a block of anchors and a block of rows of the same dimensions."""
    groups = rows.groupBy("dimensions", "length_group", "block").count().drop("count")
    blocks = groups.groupBy("dimensions").agg(F.collect_list(F.struct("length_group", "block")).alias("every"))
    anchor_blocks = anchors.groupBy("dimensions").agg((F.max("anchor_block") + 1).alias("anchor_blocks"))
    left = (anchors.join(blocks, "dimensions").withColumn("at", F.explode("every"))
            .select(*anchors.columns, "at.length_group", "at.block"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("anchor_blocks") - 1))
    right = rows.join(anchor_blocks, "dimensions").withColumn("anchor_block", every).drop("anchor_blocks")
    key = ["dimensions", "anchor_block", "length_group", "block"]
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(search, schema)


def positives_search(count: int):
    """A function for ``against_blocks``: each anchor's best rows of its own label in one block."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            labels, ids = rows.column("label").to_numpy(), rows.column("vec_id").to_numpy()
            vectors, groups = matrix(rows.column("vector").combine_chunks()), {}
            for anchor_id, label, anchor in zip(anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(),
                                                matrix(anchors.column("vector").combine_chunks())):
                if label not in groups:
                    groups[label] = LengthGroup(ids[labels == label], vectors[labels == label])
                found += [(anchor_id, *p) for p in positives_in(groups[label], anchor_id, anchor, count)]
        return pa.table(dict(zip(["anchor_id", "positive_id", "positive_score"], np.array(found, np.int64).reshape(-1, 3).T)))

    return search


def negatives_search(count: int, band: tuple[int, int]):
    """A function for ``against_blocks``: for each anchor and positive, the best rows within the band in one block."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            labels = rows.column("label").to_numpy()
            group = LengthGroup(rows.column("vec_id").to_numpy(), matrix(rows.column("vector").combine_chunks()))
            for anchor_id, label, positives, anchor in zip(
                    anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(),
                    anchors.column("positives").to_pylist(), matrix(anchors.column("vector").combine_chunks())):
                rows_met = group.feasible(anchor, min(p["positive_score"] for p in positives) * band[0] / 100)
                rows_met = rows_met[labels[rows_met] != label]
                scores = group.scores(anchor, rows_met)
                for positive in positives:
                    score = positive["positive_score"]
                    fit = np.flatnonzero((band[0] * score <= 100 * scores) & (100 * scores <= band[1] * score))
                    for place in fit[best(scores[fit], group.ids[rows_met[fit]], count)]:
                        found.append((anchor_id, positive["positive_id"], score, group.ids[rows_met[place]], scores[place]))
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.table(dict(zip(names, np.array(found, np.int64).reshape(-1, 5).T)))

    return search


def mine_negatives(vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   band: tuple[int, int] = BAND_PERCENT, scale: int = SCALE) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    An anchor's positives are the other rows of its label with the highest
    scores.  For each of them come the highest-scoring rows of other labels
    whose score lies between the percentages ``band`` of the positive's, ranked
    from 1.  A score is the inner product of the components times ``scale``,
    rounded down, and exact as long as it fits in a long; ties go to smaller ids.

    Rows without an id, a label or a vector, or with a null or non-finite
    component, take no part, and vectors meet only those of the same dimensions.
    Where several anchors share an id, the one with the smallest label and vector
    counts; other repeated rows count each.  ``is_anchor`` may use any
    column of ``vectors``; other columns are ignored.

    Anchors meet all rows in blocks of bounded size, so a common label, length or
    vector is spread over tasks, and each block sends only its best rows.
    """
    work_root(vectors.sparkSession)
    marked = vectors.withColumn("_anchor", F.coalesce(is_anchor, F.lit(False)))
    rows = (usable_rows(marked, vec_id, vector, label, scale)
            .withColumn("dimensions", F.size("vector"))
            .withColumn("length_group", F.floor(F.log1p(F.aggregate(
                "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)) / (2 * float(np.log(LENGTH_STEP))))))
    chosen = (usable_rows(marked.where("_anchor"), vec_id, vector, label, scale)
              .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
              .select("vec_id", "row.*", F.size("row.vector").alias("dimensions")))
    by = ["dimensions", "length_group"]
    blocks = in_blocks(rows, "block", block_counts(rows, "block", by), by).checkpoint()
    anchors = in_blocks(chosen, "anchor_block", block_counts(chosen, "anchor_block", ["dimensions"]), ["dimensions"]).checkpoint()

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    nearest = (against_blocks(anchors, blocks, positives_search(positives), "anchor_id long, positive_id long, positive_score long")
               .withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
               .groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    known = anchors.join(nearest.withColumnRenamed("anchor_id", "vec_id"), "vec_id").checkpoint()
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (against_blocks(known, blocks, negatives_search(negatives, band),
                           "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))

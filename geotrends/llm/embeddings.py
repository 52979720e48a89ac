"""Near-duplicate vectors: spherical k-means cells with blocked cosine products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.llm.components import connected_components
from geotrends.sources import work_root

MIN_COSINE = 0.98
# Cells are fitted on at most this many vectors.
SAMPLE_VECTORS = 20_000
VECTORS_PER_CELL = 4096
MAX_CELLS = 1024
BLOCK = 2048
ROUNDS = 8


def is_usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pa.Array, size: int | None = None) -> np.ndarray:
    """Vectors as rows of length one, in double precision; ``size`` cuts or fills them up with zeros."""
    flat, sizes = vectors.flatten().to_numpy(zero_copy_only=False).astype(float), vectors.value_lengths().to_numpy()
    if len(set(sizes.tolist())) == 1:
        rows = flat.reshape(len(sizes), -1)
    else:
        rows = np.zeros((len(sizes), sizes.max(initial=0)))
        rows[np.arange(rows.shape[1]) < sizes[:, None]] = flat
    if rows.size:
        rows = rows / np.abs(rows).max(axis=1, keepdims=True)
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    if size is not None:
        rows = np.pad(rows[:, :size], ((0, 0), (0, max(0, size - rows.shape[1]))))
    return rows


def fit_cells(vectors: np.ndarray, cells: int, seed: int = 0) -> np.ndarray:
    """Centres of unit length from spherical k-means."""
    centres = vectors[np.random.default_rng(seed).choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(ROUNDS):
        nearest = (vectors @ centres.T).argmax(axis=1)
        for cell in np.unique(nearest):
            total = vectors[nearest == cell].sum(axis=0)
            centres[cell] = total / max(np.linalg.norm(total), 1e-12)
    return centres


def visited(vectors: np.ndarray, centres: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and whether a close vector can have its home in each cell.

    The plane between two centres separates their cells.  A vector can only
    have a neighbour beyond it if its own distance from the plane is at most
    the sine of the largest angle between neighbours, so no link is lost.
    """
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2) if len(centres) <= 64 else \
        np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    reach = np.sqrt(1 - min_cosine ** 2) * apart[home] + 1e-9
    return home, near[np.arange(len(near)), home][:, None] - near <= reach


def in_cells(centres: np.ndarray, min_cosine: float):
    """A function for ``mapInArrow``: one copy of each vector for every cell it has to visit."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                home, visits = visited(unit_rows(part.column("vector"), centres.shape[1]), centres, min_cosine)
                row, cell = np.nonzero(visits)
                copies = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*copies.columns, pa.array(cell), pa.array(home[row] == cell)],
                                                 [*part.schema.names, "cell", "is_home"])

    return assign


def links_in_block(min_cosine: float):
    """A function for ``applyInArrow``: links between the home rows and the visitors of one block.

    Every home row gets a row with its number of links; every linked set gets
    one edge per member, to the set's first home row, instead of all pairs.
    """

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        home = rows.column("as_home").to_numpy()
        vectors = unit_rows(rows.column("vector").chunk(0))
        ids, copies = rows.column("vec").to_numpy(), rows.column("copies").to_numpy()
        close = vectors[home] @ vectors[~home].T >= min_cosine
        left, right, links = ids[home], ids[~home], close @ copies[~home]
        # A vector always meets its own copies, whatever rounding makes of their cosine.
        links += np.where((left[:, None] == right) & ~close, copies[~home], 0).sum(axis=1)
        edges, waiting, unseen = [], np.ones(len(left), bool), np.ones(len(right), bool)
        for first in range(len(left)):
            front = np.array([first]) if waiting[first] else np.array([], int)
            waiting[first] = False
            while len(front):
                met = close[front].any(axis=0) & unseen
                unseen &= ~met
                front = np.flatnonzero(close[:, met].any(axis=1) & waiting) if met.any() else front[:0]
                waiting[front] = False
                edges += [(left[first], x) for x in np.concatenate([right[met], left[front]]).tolist()]
        a, b = np.array([e for e in edges if e[0] != e[1]], np.int64).reshape(-1, 2).T
        none = np.zeros(len(a), np.int64)
        return pa.table({"a": np.concatenate([left, a]), "b": pa.array(np.concatenate([left, b])),
                         "links": np.concatenate([links, none]).astype(np.int64)})

    return compare


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                           min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row: one vector of each linked group is kept.

    Two vectors link when their labels are equal and not null, their lengths
    are equal, and their cosine is at least ``min_cosine``.  A vector that is
    null, zero, or holds a null or non-finite component, and one without an id or
    label, has no links and is its own component.  Equal vectors are compared
    once, with their number; repeated rows count as vectors of their own.
    Other columns are ignored.

    Cells hold about ``VECTORS_PER_CELL`` vectors up to ``MAX_CELLS`` cells.  A
    cell's rows are dealt to square blocks of bounded size, so that a cell or
    label that holds a large share of all rows is spread over many tasks.
    """
    work_root(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
    usable = is_usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    distinct = (rows.where(usable).groupBy("label", "vector")
                .agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies")).checkpoint())
    count = distinct.count()
    share = min(1.0, SAMPLE_VECTORS / max(count, 1))
    picked = (distinct.where(F.pmod(F.xxhash64("vec"), F.lit(1 << 30)) < share * (1 << 30)).orderBy("vec")
              .limit(SAMPLE_VECTORS).select("vector").toArrow().column("vector").combine_chunks())
    sample = unit_rows(picked if isinstance(picked, pa.Array) else picked.chunk(0)) if len(picked) else np.ones((1, 1))
    centres = fit_cells(sample, max(1, min(MAX_CELLS, count // VECTORS_PER_CELL)))

    cell = ["label", "length", "cell"]
    copies = (distinct.withColumn("length", F.size("vector"))
              .mapInArrow(in_cells(centres, min_cosine),
                          distinct.schema.add("length", "integer").add("cell", "long").add("is_home", "boolean")))
    sizes = copies.groupBy(cell).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = copies.join(sizes, cell).withColumn("own", F.pmod(F.xxhash64("vec"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    blocks = [*cell, "home_block", "visitor_block"]
    columns = [*blocks, "vec", "copies", "vector", "as_home"]
    homes = (dealt.where("is_home").withColumn("visitor_block", every)
             .withColumn("home_block", F.col("own")).withColumn("as_home", F.lit(True)))
    visitors = dealt.withColumn("home_block", every).withColumn("visitor_block", F.col("own")).withColumn("as_home", F.lit(False))
    found = (homes.select(columns).union(visitors.select(columns)).groupBy(blocks)
             .applyInArrow(links_in_block(min_cosine), "a long, b long, links long").checkpoint())

    parts = connected_components(found.where("a <> b").select("a", "b"))
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    classes = (distinct.join(links, distinct.vec == links.a).join(parts, F.col("vec") == parts.node, "left")
               .select("label", "vector", (F.col("links") - 1).alias("n_links"), F.coalesce("component", "vec").alias("component_id")))
    linked = rows.where(usable).join(classes, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate class of every vector in the embeddings table under ``base``."""
    return near_duplicate_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))

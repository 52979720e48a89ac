"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrends.sources import work_root


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(node, component)`` for every node with a link; component is its smallest node.

    ``edges`` has two columns of one orderable type, in any direction and with
    any repeats; a row with a null end, or with the same node twice, is no link.
    An empty edge list gives an empty result.

    Alternating large-star and small-star steps turn every component into a
    star around its smallest node within a number of steps that grows with
    the logarithm of the component's size.  Each step is a minimum per node
    (partially aggregated, so a node with very many links is reduced in every
    task first) and a join, and is checkpointed, so that a lost executor
    costs one step at most.
    """
    work_root(edges.sparkSession)
    left, right = edges.columns
    pairs = edges.select(F.col(f"`{left}`").alias("a"), F.col(f"`{right}`").alias("b")).na.drop()
    stars = (pairs.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    seen = None
    for _ in range(max_rounds):
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == seen or not state[0]:
            break
        seen = state
        stars = _small_star(_large_star(stars)).checkpoint()
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    return stars.union(stars.select("b", "b").distinct()).toDF("node", "component")


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = pairs.union(pairs.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m"))
    moved = pairs.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()

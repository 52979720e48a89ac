"""Joins between series and dimensions.

No join here carries a broadcast hint: which side to broadcast is left to
Spark's size estimate and, with adaptive execution, to the measured size of
the shuffled side at run time.  A dimension that grows past the threshold
then falls back to a sort-merge join instead of exhausting memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolation(ValueError):
    """Raised when a one-to-one alignment finds a repeated key."""


def _null_safe(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]):
    return reduce(lambda a, b: a & b, [left[lk].eqNullSafe(right[rk]) for lk, rk in pairs])


def _reject_clashes(left: DataFrame, right: DataFrame, keys: set[str]) -> None:
    clash = (set(left.columns) & set(right.columns)) - keys
    if clash:
        raise ValueError(f"columns on both sides of the join: {sorted(clash)}")


def join_population(facts: DataFrame, population: DataFrame,
                    fact_key: str = "area_code", pop_key: str = "code") -> DataFrame:
    """Left join of facts to a population table; facts without population survive."""
    pop = population.withColumnRenamed(pop_key, "_pop_key")
    _reject_clashes(facts, pop, {"_pop_key"})
    joined = facts.join(pop, facts[fact_key].eqNullSafe(pop["_pop_key"]), "left")
    return joined.drop("_pop_key")


def join_boundaries(boundaries: DataFrame, facts: DataFrame,
                    boundary_key: str = "lad19cd", fact_key: str = "area_code") -> DataFrame:
    """Left join from boundaries: every boundary survives; facts without one drop out."""
    _reject_clashes(boundaries, facts, set())
    return boundaries.join(facts, boundaries[boundary_key].eqNullSafe(facts[fact_key]), "left")


def key_violations(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys repeated on either side: ``side``, the keys and ``n``, the row count.

    Null keys form one group.  Repeats are counted whether or not the key
    is matched on the other side.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        return counted.select(F.lit(name).alias("side"), *keys, "n")

    return side(left, "left").unionByName(side(right, "right"))


def align_series(left: DataFrame, right: DataFrame, keys: list[str], check: bool = True) -> DataFrame:
    """Full outer join on ``keys`` with one copy of each key; null keys match.

    With ``check`` (the default) a repeated key on either side raises
    :class:`KeyViolation` before anything is returned; this runs one small
    aggregation job.
    """
    _reject_clashes(left, right, set(keys))
    if check:
        bad = key_violations(left, right, keys).limit(5).collect()
        if bad:
            raise KeyViolation(f"repeated keys in a one-to-one alignment: {[r.asDict() for r in bad]}")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    joined = left.join(r, _null_safe(left, r, [(k, f"_r_{k}") for k in keys]), "full")
    return joined.select(
        *[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys],
        *[c for c in left.columns if c not in keys],
        *[c for c in right.columns if c not in keys],
    )


def totals_for_snapshot(totals: DataFrame, snapshot: DataFrame, date_col: str = "date") -> DataFrame:
    """Rows of the totals table whose date occurs in ``snapshot``."""
    return totals.join(snapshot.select(date_col), date_col, "left_semi")


def drill_down(history: DataFrame, selected: DataFrame, key: str = "area_name") -> DataFrame:
    """History rows of the selected entities, matched by ``key`` with plain equality."""
    return history.join(selected.select(key).distinct(), key, "left_semi")

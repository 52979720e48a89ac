"""Current rows of revised feeds, and quarantine of rows with unusable dates.

A feed can deliver the same key several times: exact repeats, and revisions
with a later ``reported_at``.  The current row of a key is its latest
revision; ties go to the greatest figures, nulls lowest, and then to the
remaining columns so the choice never depends on row order.

Plan shape: the pick is an aggregation with a partial step in every task,
so copies and revisions of a key are reduced before the one shuffle on the
key; counting versions adds one partial-aggregated pass over exact repeats.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrends.functions.dates import day_text_problem, parse_day


@dataclass(frozen=True)
class FeedSpec:
    """How to clean one revised feed."""

    key: tuple[str, ...]          # natural key besides the date
    figures: tuple[str, ...]      # tie-breakers after reported_at, greatest wins
    nan_columns: tuple[str, ...] = ()  # NaN means "not reported" here
    text_date: str = "date"
    delivered: str = "reported_at"


PLACE_FEED = FeedSpec(key=("region", "province"), figures=("cases", "deaths", "new_cases", "new_deaths"))
AREA_FEED = FeedSpec(
    key=("area_code",),
    figures=("new_cases", "weekly_cases", "weekly_average"),
    nan_columns=("weekly_average",),
)


# Keys that may have more than this share of all rows are picked from before rows are dealt out.
CROWDED_SHARE = 0.001
# About as many rows as a task sorts in memory.
ROWS_PER_TASK = 500_000


def by_key_ranges(rows: DataFrame, key: list[str], n_rows: int, ordered: bool = True) -> DataFrame:
    """Deal rows out by ranges of ``key``, to more tasks the more rows there are, so that no task has to spill when it sorts its own.

    Without ``ordered`` they are dealt out by the key's hash: Spark then needn't compute ``rows`` an extra time to find the ranges.
    """
    parts = -(-n_rows // ROWS_PER_TASK)
    deal = rows.repartitionByRange if ordered else rows.repartition
    # Spark finds a number itself for few rows, and merges small parts.
    return deal(parts, *key) if parts > rows.sparkSession.sparkContext.defaultParallelism else deal(*key)


def in_key_ranges(rows: DataFrame, key: list[str], pick: Callable[[DataFrame], DataFrame], ordered: bool = True) -> DataFrame:
    """Deal ``rows`` out by ranges of ``key``, so that picking from them and writing them by date need no other shuffle.

    A key's rows meet in one task.  Those of keys with a large share of all rows go
    through ``pick`` first, which reduces them in every task.  One pass counts the rows
    and finds such keys; where there are none, ``rows`` are dealt out as they are.
    Rows that aren't written in the order of ``key`` need no ranges: see ``ordered`` of :func:`by_key_ranges`.
    """
    hashed = F.xxhash64(*key)
    often = F.expr(f"approx_top_k(key, {round(1 / CROWDED_SHARE)})")
    n_rows, found = rows.select(hashed.alias("key")).agg(F.count("*"), often).first()
    crowded = [item for item, n in found if n > CROWDED_SHARE * n_rows]
    if crowded:
        rows = rows.where(~hashed.isin(crowded)).unionByName(pick(rows.where(hashed.isin(crowded))))
    return by_key_ranges(rows, key, n_rows, ordered)


def quarantine_rows(raw: DataFrame, columns: list[str], text_date: str = "date") -> DataFrame:
    """Raw rows whose date is missing or unreadable, with the reason; repeats kept."""
    reason = day_text_problem(text_date)
    return raw.select(
        F.col(text_date).alias("date_text"), *[F.col(c) for c in columns], reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def pick_order(spec: FeedSpec, cols: list[str]) -> list[str]:
    """Columns in pick order, greatest first: delivery time, figures, then every other column."""
    lead = [spec.delivered, *spec.figures]
    rest = [c for c in cols if c not in lead and c not in ("date", *spec.key)]
    return lead + rest


def current_rows(raw: DataFrame, spec: FeedSpec, with_versions: bool = True,
                 columns: list[str] | None = None, in_ranges: bool = False, ordered: bool = True) -> DataFrame:
    """One row per (date, key): the key's current revision.

    ``raw`` holds the feed as delivered, with text dates.  Rows with an
    unusable date are left out.  The result has the parsed ``date`` first,
    the other columns unchanged (NaN turned to null in ``spec.nan_columns``)
    and, when ``with_versions``, ``n_versions``: the number of distinct
    source rows of the key, all columns compared.

    ``columns`` (without versions only) names the columns a caller needs
    besides the key.  Columns not named are then neither read nor used as
    last tie-breakers: rows that tie on delivery time and figures differ
    only in such columns, so the named ones come out the same.

    The pick is ``max`` of a struct ordered as the rule says (Spark orders
    null fields lowest), so it is associative: every task reduces its own
    rows per key before the shuffle, and a key or a group of copies holding
    a large share of the rows never reaches one task whole.  Counting
    versions first removes exact repeats the same way, with a partial
    aggregation in every task.

    With ``in_ranges`` the result is dealt out and sorted by (date, key), as
    tables are written, at the cost of one shuffle in all; see :func:`in_key_ranges`,
    also for ``ordered``.
    """
    if columns is not None and with_versions:
        raise ValueError("versions are counted over all columns")
    cols = raw.columns
    if columns is not None:
        keep = [spec.delivered, *spec.figures, *columns]
        cols = [c for c in cols if c in (spec.text_date, *spec.key) or c in keep]
        raw = raw.select(*cols)
    day = parse_day(spec.text_date)
    # Null for the usual spelling of a day, which most rows have; only versions need it.
    spelling = F.when(F.col(spec.text_date) != day.cast("string"), F.col(spec.text_date))
    source = raw.select("*", spelling.alias("_date_text")).withColumn(spec.text_date, day).where(F.col(spec.text_date).isNotNull())
    key = [spec.text_date, *spec.key]
    for c in spec.nan_columns:
        # Equal rows stay equal, and so do different ones: the figure as it came takes part below.
        source = source.withColumns({f"_given_{c}": F.col(c), c: F.when(~F.isnan(c), F.col(c))})
    order = pick_order(spec, [*cols, "_date_text"] if with_versions else cols)
    given = [f"_given_{c}" for c in spec.nan_columns]
    source = source.select(*key, *order, *(given if with_versions else []), *([F.lit(1).cast("long").alias("n_versions")] if with_versions else []))

    def pick(rows: DataFrame) -> DataFrame:
        aggs = [F.max(F.struct(*order, *(given if with_versions else []))).alias("_pick")]
        if with_versions:
            # Exact repeats are one version: the date text takes part, so two
            # spellings of one day are two versions of the key.
            rows = rows.dropDuplicates()
            aggs.append(F.sum("n_versions").alias("n_versions"))
        picked = rows.groupBy(*key).agg(*aggs)
        return picked.select(*[F.col(c) if c in (*key, "n_versions") else F.col(f"_pick.{c}").alias(c) for c in rows.columns])

    first = [spec.text_date, *[c for c in cols if c != spec.text_date]]
    return pick(in_key_ranges(source, key, pick, ordered) if in_ranges else source).select(*first, *(["n_versions"] if with_versions else []))

"""GeoJSON files: one feature per line, or one document that holds them all.

A large document has no line ends to split it by, so it is read in pieces between
closing braces.  Whether a piece lies inside a quoted text, and how deep in brackets,
depends on all that comes before it: a first pass sums up every block of the file, the
few sums are combined in order, and a second pass cuts out whole features.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ESCAPED = re.compile(r"\\.", re.S)
QUOTED = re.compile(r'"[^"]*(?:"|$)')
FEATURE_LIST = re.compile(r'"features"\s*:\s*\[')


def after_piece(piece: str, in_text: bool) -> tuple[bool, int]:
    """Whether the piece ends inside a quoted text, and by how much it changes the depth.

    The closing brace after the piece counts, unless it is part of a text.
    """
    bare = ESCAPED.sub("", piece)
    ends_in_text = in_text ^ (bare.count('"') % 2 == 1)
    outside = QUOTED.sub("", '"' + bare if in_text else bare)
    return ends_in_text, outside.count("{") + outside.count("[") - outside.count("]") - (not ends_in_text)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], str]]:
    """Each piece with the file and the block that hold it; pieces come in the order of the file."""
    for batch in batches:
        yield from zip(zip(batch.column("file").to_pylist(), batch.column("block").to_pylist()), batch.column("value").to_pylist())


def sum_up_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: what it does to either state that it can start in, and whether it opens a list of features."""
    sums: dict[tuple[str, int], list] = {}
    for key, piece in _pieces(batches):
        state = sums.setdefault(key, [False, 0, True, 0, False])
        state[4] |= not state[0] and state[1] <= 1 and key[1] == 0 and bool(FEATURE_LIST.search(piece))
        for at in (0, 2):
            state[at], change = after_piece(piece, state[at])
            state[at + 1] += change
    columns = zip(*[(*key, *state) for key, state in sums.items()]) if sums else [[]] * 7
    names = ["file", "block", "text_after_plain", "plain_change", "text_after_text", "text_change", "is_list"]
    kinds = [pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.bool_(), pa.int64(), pa.bool_()]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def block_starts(sums: list) -> dict[tuple[str, int], tuple[bool, int, int]]:
    """For each block: whether it starts inside a text, its depth there, and the depth at which features end."""
    starts, file = {}, None
    for row in sorted(sums, key=lambda r: (r.file, r.block)):
        if row.file != file:
            file, in_text, depth, level = row.file, False, 0, 2 if row.is_list else 0
        starts[row.file, row.block] = in_text, depth, level
        depth += row.text_change if in_text else row.plain_change
        in_text = row.text_after_text if in_text else row.text_after_plain
    return starts


def cut_features(starts: dict[tuple[str, int], tuple[bool, int, int]]):
    """A function for ``mapInArrow``: runs of pieces up to the end of a feature, or of the block."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []

        def row(ended: bool) -> pa.RecordBatch:
            values = [*current, number, "}".join(held) + "}", ended]
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], ["file", "block", "number", "feature", "ended"])

        for key, piece in _pieces(batches):
            if key != current:
                if held:
                    yield row(False)
                current, held, number = key, [], 0
                in_text, depth, level = starts[key]
                # Members that come before the list of features aren't part of one.
                waiting = level > 0 and key[1] == 0
            if waiting and not in_text and depth <= 1 and (found := FEATURE_LIST.search(piece)):
                waiting, held, depth, piece = False, [], 2, piece[found.end():]
            in_text, change = after_piece(piece, in_text)
            depth += change
            held.append(piece)
            if not waiting and not in_text and depth == level:
                yield row(True)
                held, number = [], number + 1
        if held:
            yield row(False)

    return cut


def scan_features(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature, its text in the column ``feature``.

    Files may hold one feature per line or a single ``FeatureCollection``, also
    mixed in one folder.  A feature itself has to fit in a row, and the list of
    features has to begin within the first block of its file.
    """
    pieces = (spark.read.option("lineSep", "}").text(path)
              .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")))
    sums = pieces.mapInArrow(sum_up_blocks, "file string, block long, text_after_plain boolean, plain_change long, "
                                            "text_after_text boolean, text_change long, is_list boolean")
    # One row for every block that Spark reads (128 MB by default).
    starts = block_starts(sums.collect())
    runs = pieces.mapInArrow(cut_features(starts), "file string, block long, number long, feature string, ended boolean")
    # Only the first and last run of a block can belong to a feature that another block holds a part of.
    split = runs.where("number = 0 or not ended")
    order = Window.partitionBy("file").orderBy("block", "number")
    ends = F.coalesce(F.sum(F.col("ended").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # A run that ended has its last brace; one that stopped at the end of a block has it too, from the text.
    joined = (split.withColumn("group", ends).groupBy("file", "group")
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "number", "feature"))), lambda r: r["feature"]), "").alias("feature")))
    every = runs.where("number > 0 and ended").select("feature").union(joined.select("feature"))
    return every.select(F.regexp_replace("feature", r"^[\s,\x1e]+", "").alias("feature")).where(F.get_json_object("feature", "$.type") == "Feature")


def scan_boundaries(spark: SparkSession, path: str, properties: list[str]) -> DataFrame:
    """Read GeoJSON features, in either form of file.

    Returns one row per feature with ``id``, the named ``properties`` as
    text columns, and ``geometry`` as GeoJSON text.
    """
    cols: list[Column] = [F.get_json_object("feature", "$.id").alias("id")]
    cols += [F.get_json_object("feature", f"$.properties.{p}").alias(p) for p in properties]
    cols.append(F.get_json_object("feature", "$.geometry").alias("geometry"))
    return scan_features(spark, path).select(*cols)


def feature_json(df: DataFrame, geometry: str = "geometry", id_col: str | None = None) -> Column:
    """One GeoJSON Feature per row as JSON text.

    All columns other than ``geometry`` (and ``id_col``) become properties;
    null values and geometries that are no JSON are written as JSON null; dates as ``yyyy-MM-dd``.
    """
    props = [c for c in df.columns if c not in (geometry, id_col)]
    fields = [F.lit("Feature").alias("type")]
    if id_col is not None:
        fields.append(F.col(id_col).alias("id"))
    fields.append(F.try_parse_json(F.col(geometry)).alias("geometry"))
    fields.append(F.struct(*[F.col(f"`{p}`") for p in props]).alias("properties"))
    return F.to_json(
        F.struct(*fields),
        {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"},
    )


def write_features(df: DataFrame, path: str, geometry: str = "geometry", id_col: str | None = None) -> None:
    """Write rows as GeoJSON features, one per line, replacing ``path``."""
    df.select(feature_json(df, geometry, id_col).alias("value")).write.mode("overwrite").text(path)

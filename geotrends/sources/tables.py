"""Declared schemas of the raw feeds and readers that bind columns by name."""

from __future__ import annotations

import csv
import gzip
import io
import itertools
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrends.functions.dates import parse_day
from geotrends.sources.geojson import scan_boundaries
from geotrends.sources.sinks import path_exists

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw feeds as delivered: dates are text, as in the source CSV files.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "geo_time_evolution": _schema(
        ("date", S), ("region", S), ("province", S), ("lat", D), ("long", D),
        ("cases", L), ("deaths", L), ("new_cases", L), ("new_deaths", L), ("reported_at", TS),
    ),
    "local_uk": _schema(
        ("date", S), ("area_code", S), ("area_name", S), ("new_cases", L),
        ("weekly_cases", L), ("weekly_average", D), ("reported_at", TS),
    ),
    "local_authority_populations": _schema(("code", S), ("name", S), ("population", S)),
    "la_districts_dec19": _schema(
        ("objectid", L), ("lad19cd", S), ("lad19nm", S), ("lad19nmw", S),
        ("long", D), ("lat", D), ("geometry", S),
    ),
    "global_by_day": _schema(
        ("date", S), ("cases", L), ("deaths", L), ("new_cases", L), ("new_deaths", L),
        ("total_vaccinations", L), ("daily_vaccinations", L),
        ("people_vaccinated_per_hundred", D), ("people_fully_vaccinated_per_hundred", D),
    ),
    "continents_by_day": _schema(
        ("date", S), ("continent", S), ("cases", L), ("deaths", L), ("new_cases", L), ("new_deaths", L),
    ),
    "vaccinations_by_continent_by_day": _schema(
        ("date", S), ("continent", S), ("total_vaccinations", L), ("daily_vaccinations", L),
    ),
    "land_polygons": _schema(
        ("land_id", L), ("featurecla", S), ("scalerank", I), ("min_zoom", D), ("geometry", S),
    ),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (one Parquet file or folder)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def csv_path(base: str, name: str) -> str:
    """Location of feed ``name`` delivered as CSV under ``base`` (a file or folder)."""
    return f"{base.rstrip('/')}/{name}.csv"


def geojson_path(base: str, name: str) -> str:
    """Location of feed ``name`` delivered as GeoJSON features under ``base`` (a file or folder)."""
    return f"{base.rstrip('/')}/{name}.geojson"


# Set to false where no CSV cell holds a line break: Spark can then split large files.
MULTI_LINE_SETTING = "geotrends.csv.multiLine"


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a raw feed with its declared schema; columns bind by name.

    The feed is ``<name>.parquet`` under ``base``; when there is none,
    ``<name>.csv`` is read with :func:`scan_csv` or the features of
    ``<name>.geojson``, whose properties are the columns.  Extra columns are
    ignored and missing ones read as null, so upstream column order never matters.
    """
    schema = RAW_SCHEMAS[name]
    if not path_exists(spark, table_path(base, name)):
        if path_exists(spark, csv_path(base, name)):
            return scan_csv(spark, csv_path(base, name), schema, spark.conf.get(MULTI_LINE_SETTING, "true") == "true")
        if path_exists(spark, geojson_path(base, name)):
            return scan_layer(spark, geojson_path(base, name), schema)
    return spark.read.schema(schema).parquet(table_path(base, name))


def scan_layer(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """GeoJSON features as rows of ``schema``: its columns are properties, but for ``geometry``."""
    found = scan_boundaries(spark, path, [name for name in schema.names if name != "geometry"])
    return found.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


_MISSING_TOKENS = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "n/a"]


def _first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, compressed or not, on any file system Spark can reach."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(conf).open(file)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        source = stream if codec is None else codec.createInputStream(stream)
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(source, "UTF-8")).readLine()
    finally:
        stream.close()


def csv_files(spark: SparkSession, path: str) -> list[str]:
    """The files that ``path``, a file or a folder, stands for."""
    return [unquote(f) for f in spark.read.text(path).inputFiles()]


def files_by_header(spark: SparkSession, files: list[str]) -> dict[tuple[str, ...], list[str]]:
    """CSV files grouped by their header line; files without one are left out."""
    groups: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for file, line in zip(files, pool.map(lambda f: _first_line(spark, f), files)):
            if line:
                groups.setdefault(tuple(next(csv.reader([line.removeprefix("\ufeff")]))), []).append(file)
    return groups


def scan_csv(spark: SparkSession, path: str | list[str], schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read CSV files and give them ``schema``, binding columns by each file's own header.

    Files whose headers differ may lie in one folder: a column's place does not
    matter, extra columns are ignored and missing ones are null.  Quoted cells may hold
    commas and doubled quotes; set ``multi_line`` if they hold line breaks, which
    keeps Spark from splitting a file.  Text stays as written and only the empty
    cell is null; in other columns ``NA``, ``NaN`` and the like are null too.  Whole-number columns are
    cast through a decimal so that ``12.0`` reads as 12; dates use
    year-month-day text with optional zero padding.
    """
    files = path if isinstance(path, list) else csv_files(spark, path)
    parts = [_read_alike(spark, group, header, schema, multi_line) for header, group in files_by_header(spark, files).items()]
    if not parts:
        return spark.createDataFrame([], schema)
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    return found


def read_cells(spark: SparkSession, files: list[str], width: int, multi_line: bool, null: str = "") -> DataFrame:
    """The cells of CSV files as text columns ``c0``, ``c1`` and so on.

    Empty cells are null, quoted ones too, unless ``null`` names a text that no cell holds.
    """
    return (spark.read.schema(_schema(*[(f"c{i}", S) for i in range(width)])).option("header", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("nullValue", null)
            .option("quote", '"').option("escape", '"').option("multiLine", multi_line).csv(files))


def _read_alike(spark: SparkSession, files: list[str], header: tuple[str, ...], schema: T.StructType, multi_line: bool) -> DataFrame:
    """CSV files that share one header.  Every cell is read as text first."""
    raw = read_cells(spark, files, len(header), multi_line)
    cells = {name: F.col(raw.columns[header.index(name)]) for name in schema.names if name in header}
    return raw.select(*[typed_cell(cells.get(f.name), f) for f in schema.fields])


def typed_cell(stored: Column | None, field: T.StructField) -> Column:
    """A cell's text as a column of the declared type; null for a column that the file lacks."""
    if stored is None:
        return F.lit(None).cast(field.dataType).alias(field.name)
    trimmed = F.trim(stored)
    given = ~trimmed.isin(_MISSING_TOKENS)
    if isinstance(field.dataType, T.StringType):
        value = F.when(stored != "", stored)
    elif isinstance(field.dataType, T.DateType):
        value = F.when(given, parse_day(trimmed))
    elif isinstance(field.dataType, (T.LongType, T.IntegerType, T.ShortType)):
        value = F.when(given, trimmed.cast("decimal(38,6)").cast(field.dataType))
    else:
        value = F.when(given, trimmed.cast(field.dataType))
    return value.alias(field.name)


ROWS_AT_ONCE = 10_000


def parse_csv_files(files: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows of CSV files given whole as ``path`` and ``content``, each bound by its own header.

    For streams, where the files of a batch can't be looked at before they are
    read.  One task parses a file, with the same rules as :func:`scan_csv`;
    quoted cells may hold line breaks.
    """
    names = schema.names

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                data = gzip.open(io.BytesIO(content.as_py())) if path.endswith(".gz") else io.BytesIO(content.as_py())
                rows = csv.reader(io.TextIOWrapper(data, "utf-8-sig", newline=""))
                header = next(rows, [])
                places = [header.index(n) if n in header else None for n in names]
                while part := list(itertools.islice(rows, ROWS_AT_ONCE)):
                    cells = [[None if p is None or p >= len(row) else row[p] for row in part if row] for p in places]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in cells], names)

    text = files.select("path", "content").mapInArrow(parse, _schema(*[(n, S) for n in names]))
    return text.select(*[typed_cell(F.col(f.name), f) for f in schema.fields])

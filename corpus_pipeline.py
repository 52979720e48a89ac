"""From raw documents to training ids: five stages, each written and read again before the next."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.llm import decontamination, language, personal_data, pieces, simhash
from geotrends.sources import materialize, work_path


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop texts without any letter, and fill in ``lang`` where it is missing.

    The network learns from the documents that carry a language.  Without any,
    ``lang`` stays null.
    """
    network = language.fit(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, network)
    kept = found.where(F.col("lang_pred") != language.UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Documents without an id are kept unless they repeat another one's text.
    """
    classes = simhash.near_duplicates(docs)
    first = classes.where("doc_id = component_id or doc_id is null").select("doc_id").distinct()
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["doc_id"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def without_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = decontamination.mark_passages(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    return found.where(~decontamination.is_contaminated()).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data in every text by its kind."""
    return docs.withColumn("text", personal_data.redacted(F.col("text"))).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def as_ids(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """SentencePiece ids of every text, in one or more parts per document."""
    return pieces.encode_texts(docs, keep=("doc_id", "lang", "source"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("ids", as_ids),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table under ``base``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, base), work_path(spark, "corpus", str(number)))
    return docs

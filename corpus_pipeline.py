"""From raw documents to packed token sequences, one stored stage after another.

    import corpus_pipeline
    sequences = corpus_pipeline.run(spark, "/data/corpus")

Stages take documents as read from Parquet files. The folder holds the Parquet tables ``documents`` (doc_id, text, lang, source,
n_chars) and ``labels`` (doc_id, quality). Each stage works on all rows that the
one before it kept, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm import line_dedup, mixing, packing, quality_rules, simhash_dedup
from touchcredit.sources.tables import stored


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with the place where each row is stored in ``_row``.

    The place names the row for good, so a stage can decide on narrow rows and
    come back for the texts it keeps.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    return docs.withColumn("_row", place)


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The same documents without the boilerplate lines of their source."""
    cleaned = line_dedup.without_boilerplate(docs).withColumn("n_chars", F.length("text").cast("bigint"))
    return cleaned.select(*[f"`{c}`" for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash_dedup.one_of_each(numbered(docs)).drop("_row")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixture(numbered(docs)).drop("_row")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of tokenized documents with their place in a sequence."""
    return packing.packed(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-duplicates", near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's rows are stored and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

"""From raw documents to packed training windows, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which
``run`` writes as Parquet and reads again as the next stage's documents.  All
stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import line_runs, mixing, ngram_join, packing, quality
from parcelflow.llm.common import bound_batches, read_table, saved


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    bound_batches(spark)
    return quality.accepted(docs, quality.fit_quality(docs, read_table(spark, data_dir, "labels")))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete runs of lines that stand earlier in the corpus; a document that loses all its text goes."""
    bound_batches(spark)
    left = line_runs.without_repeated_runs(docs).where((F.col("lines_removed") == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    bound_batches(spark)
    return ngram_join.one_per_component(docs)


def mixed_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of scarce languages until the token shares match the target weights; none is dropped."""
    bound_batches(spark)
    return mixing.mixed(docs, read_table(spark, data_dir, "labels"), mixing.LANGUAGE_WEIGHTS)


def training_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into windows of 2,048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("repeated lines", unrepeated_lines),
    ("near duplicates", distinct_documents),
    ("language mix", mixed_languages),
    ("packing", training_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

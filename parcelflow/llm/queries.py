"""The operators applied to whole tables of a data folder, with production parameters.

Each function takes (spark, data_dir); the folder holds documents, labels,
embeddings and pages as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import chunk_dedup, line_runs, mixing, ngram_join, packing, phrases, quality, repeats, sharding, url_filter, vector_search
from parcelflow.llm.common import read_table


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest integer products of every 50th vector with all others."""
    return vector_search.top_k_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 8 shards of nearly equal bytes, balanced in tokens and rows too."""
    return (sharding.shard_documents(read_table(spark, data_dir, "documents"), shards=8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "tokens"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents connected by a Jaccard similarity of at least 0.75 of their five-word shingles."""
    return ngram_join.similar_components(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 2,048 tokens, no two of one source or of one text together."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document goes into a mix with set token shares of the languages."""
    return (mixing.mixing_rates(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), mixing.LANGUAGE_WEIGHTS)
            .drop("row_key"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that start more than once."""
    return (repeats.without_repeats(read_table(spark, data_dir, "documents"), length=400)
            .select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                    F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                    F.make_valid_utf8(F.col("kept").cast("string")).alias("text")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for each document, among those of equal text."""
    return chunk_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPT_FROM).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by the words in it."""
    return url_filter.judged_urls(read_table(spark, data_dir, "pages"))


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus."""
    return line_runs.without_repeated_runs(read_table(spark, data_dir, "documents")).select("doc_id", "lines_removed", "text")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases per language whose words stand together most unexpectedly."""
    return phrases.collocations(read_table(spark, data_dir, "documents"), min_count=100, top=2000)

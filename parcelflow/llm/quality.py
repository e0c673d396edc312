"""Quality scores from gradient-boosted trees over document statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm import boosted_trees
from parcelflow.llm.text_statistics import document_statistics

#: A document is accepted from this score on.
ACCEPT_FROM = 0.7


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, whose labels no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 40_000, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> boosted_trees.BoostedTrees:
    """Fit on the texts of at most ``max_labelled`` labelled ids that are not held out.

    The ids are those with the smallest hashes, so the sample is the same in
    every run.  Null ids and labels are left out; of several labels of an id
    the highest counts; texts of a repeated id all count, up to the same bound.
    """
    key = F.col(id_col)
    chosen = (labels.select(key.alias("id"), F.col(label_col).cast("int").alias("label"))
              .where(F.col("id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("id")))
              .groupBy("id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    statistics = F.arrow_udf(lambda text: pa.array(list(document_statistics(text)), pa.list_(pa.float64())), "array<double>")
    sample = (docs.select(key.alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
              .select("id", "label", statistics("text").alias("x")).limit(max_labelled).toPandas())
    x = np.stack(sample["x"].to_numpy()) if len(sample) else np.zeros((0, document_statistics(pa.array([""])).shape[1]))
    order = np.lexsort((*x.T, sample["id"].to_numpy(dtype="int64"))) if len(sample) else []
    return boosted_trees.fit(x[order], (sample["label"].to_numpy()[order] > 0).astype(float))


def quality_score(model: boosted_trees.BoostedTrees, text: Column) -> Column:
    """The probability that a text is good, from 0 to 1; null is scored like an empty text."""
    return F.arrow_udf(lambda texts: pa.array(model.predict(document_statistics(texts))), "double")(text)


def accepted(docs: DataFrame, model: boosted_trees.BoostedTrees, text_col: str = "text", threshold: float = ACCEPT_FROM) -> DataFrame:
    """The rows, all columns unchanged, whose text scores at least ``threshold``."""
    return docs.where(quality_score(model, F.col(text_col)) >= threshold)

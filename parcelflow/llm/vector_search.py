"""Exact top-k inner-product search over vectors bucketed by length."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.common import saved

HITS = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id``, ``parts`` = floor(scale * x) of every component x, and the length ``norm``.

    Rows whose id or vector is null, or whose vector is empty or holds a null
    or non-finite component, are left out.  Repeated rows count once.
    """
    x = F.col("v")
    usable = x.isNotNull() & (F.size(x) > 0) & ~F.exists(
        x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
            .where(F.col("vec_id").isNotNull() & usable)
            .select("vec_id", F.transform("v", lambda c: F.floor(c * scale).cast("long")).alias("parts"))
            .distinct()
            .withColumn("norm", F.sqrt(F.aggregate("parts", F.lit(0.0), lambda s, c: s + c.cast("double") * c))))


def _products(q: np.ndarray, c: np.ndarray, bound: float) -> np.ndarray:
    """Integer products; doubles are exact while every partial sum stays below 2**53."""
    return (q.astype(float) @ c.T.astype(float)) if bound < 2.0 ** 53 else q @ c.T


def search_tile(q_ids, q, least, c_ids, c, k: int, coordinate_from: float = 0.8):
    """The k best candidates of each query within one tile, as (query row, candidate row, score).

    ``least`` holds a score that k candidates of each query are known to
    reach.  With the bucket's greatest length it gives the cosine a candidate
    needs.  Queries that need more than 1 skip the bucket; those that need a high cosine
    read only the candidates whose value at the query's largest coordinate is
    feasible; the others read the candidates that are long enough.
    """
    q_norm, c_norm = np.sqrt((q.astype(float) ** 2).sum(1)), np.sqrt((c.astype(float) ** 2).sum(1))
    order = np.argsort(-c_norm, kind="stable")
    c, c_ids, c_norm = c[order], c_ids[order], c_norm[order]
    slack = 1e-9
    reach = q_norm * c_norm[0]
    with np.errstate(divide="ignore", invalid="ignore"):
        need = np.where(reach > 0, least / reach, np.where(least > 0, np.inf, -np.inf))
    live = np.flatnonzero(need <= 1 + slack)
    found = []
    bound = float(q_norm.max(initial=0) * c_norm[0])

    def keep(rows, scores, columns):
        """Of a block of products, all that reach the k-th best and the known score."""
        scores = np.where(q_ids[rows][:, None] == c_ids[columns][None, :], np.iinfo(np.int64).min, scores.astype(np.int64))
        width = scores.shape[1]
        kth = np.partition(scores, width - k, axis=1)[:, width - k] if width > k else np.full(len(rows), np.iinfo(np.int64).min + 1)
        at, col = np.nonzero(scores >= np.maximum(np.maximum(kth, np.iinfo(np.int64).min + 1), np.ceil(np.maximum(least[rows], -2.0 ** 62)).astype(np.int64))[:, None])
        found.append((rows[at], columns[col], scores[at, col]))

    steep = live[need[live] >= coordinate_from]
    if len(steep):
        unit = c / np.maximum(c_norm, 1e-300)[:, None]
        by_coordinate = {}
        for i in steep:
            f = int(np.argmax(np.abs(q[i])))
            if f not in by_coordinate:
                o = np.argsort(unit[:, f], kind="stable")
                by_coordinate[f] = (o, unit[o, f])
            o, values = by_coordinate[f]
            t, x = min(need[i], 1.0), q[i, f] / q_norm[i]
            spread = np.sqrt(max(0.0, (1 - t * t) * (1 - x * x)))
            low = -1.0 if x <= -t else t * x - spread
            high = 1.0 if x >= t else t * x + spread
            columns = o[np.searchsorted(values, low - slack):np.searchsorted(values, high + slack, side="right")]
            if len(columns):
                keep(np.array([i]), _products(q[i:i + 1], c[columns], bound), columns)
    flat = live[need[live] < coordinate_from]
    for part in np.array_split(flat, max(1, -(-len(flat) * len(c) // 4_000_000))):
        if len(part):
            with np.errstate(divide="ignore", invalid="ignore"):
                short = np.where(q_norm[part] > 0, least[part] / q_norm[part], -np.inf).min()
            length = int(np.searchsorted(-c_norm, -short * (1 - slack) if short > 0 else np.inf, side="right"))
            if length:
                keep(part, _products(q[part], c[:length], bound), np.arange(length))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows, columns, scores = map(np.concatenate, zip(*found))
    ids = c_ids[columns]
    order = np.lexsort((ids, -scores, rows))
    rows, ids, scores = rows[order], ids[order], scores[order]
    first = np.r_[True, rows[1:] != rows[:-1]] if len(rows) else np.zeros(0, bool)
    rank = np.arange(len(rows)) - np.maximum.accumulate(np.where(first, np.arange(len(rows)), 0))
    best = rank < k
    return rows[best], ids[best], scores[best]


def _tile_search(k: int):
    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = []
        sizes = candidates["parts"].map(len) if len(candidates) else pd.Series(dtype=int)
        wanted = queries["parts"].map(len) if len(queries) else pd.Series(dtype=int)
        for size in sizes.unique():
            c, q = candidates[sizes == size], queries[wanted == size]
            if len(q):
                ids = q["vec_id"].to_numpy()
                rows, hits, scores = search_tile(
                    ids, np.stack(q["parts"].to_numpy()), q["least"].to_numpy(dtype=float),
                    c["vec_id"].to_numpy(), np.stack(c["parts"].to_numpy()), k)
                out.append(pd.DataFrame({"query_id": ids[rows], "vec_id": hits, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    return search


def _best(hits: DataFrame, k: int) -> DataFrame:
    """The k best of each query; an id that occurs with several vectors counts by its best product."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def top_k_products(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                   scale: int = 256, bucket_rows: int = 8192, query_rows: int = 2048) -> DataFrame:
    """Each query's k highest integer products with all other vectors: query_id, rank, vec_id, score.

    ``is_query`` is a condition on the column ``vec_id``.  Vectors are dealt
    into buckets of falling length and queries into blocks; each pair of
    block and bucket is one bounded task.  The longest bucket is searched
    first: its k-th score is what every later bucket has to beat.  Vectors
    are compared with those of the same dimension only.  Equal products rank
    by the smaller id; a query's own id is never among its results.  An empty
    table gives no rows.
    """
    base = saved(quantised(vectors, id_col, vector_col, scale), "vectors")
    total = base.count()
    buckets = max(1, -(-total // bucket_rows))
    bucketed = saved(base.repartitionByRange(buckets, F.desc("norm"), "vec_id")
                     .withColumn("bucket", F.spark_partition_id()), "vector-buckets")
    queries = base.where(is_query)
    blocks = max(1, -(-queries.count() // query_rows))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    numbers = [r["bucket"] for r in bucketed.select("bucket").distinct().orderBy("bucket").collect()]

    def tiles(some_queries: DataFrame, some_buckets: list[int]) -> DataFrame:
        left = (some_queries.withColumn("bucket", F.explode(F.array(*map(F.lit, some_buckets)).cast("array<int>")))
                .select("block", "bucket", "vec_id", "parts", "least"))
        right = (bucketed.where(F.col("bucket").isin(some_buckets))
                 .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
                 .select("block", "bucket", "vec_id", "parts"))
        return (left.groupBy("block", "bucket").cogroup(right.groupBy("block", "bucket"))
                .applyInPandas(_tile_search(k), HITS))

    if not numbers:
        return base.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    unknown = F.lit(float("-inf"))
    first = saved(tiles(queries.withColumn("least", unknown), numbers[:1]), "first-hits")
    hits = first
    if len(numbers) > 1:
        known = _best(first, k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("known"))
        rest = queries.join(known, "vec_id", "left").withColumn("least", F.coalesce("known", unknown))
        hits = first.unionByName(tiles(rest, numbers[1:]))
    return _best(hits, k).select("query_id", "rank", "vec_id", "score")

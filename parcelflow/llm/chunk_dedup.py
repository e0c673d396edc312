"""Exact deduplication by recipes of content-defined chunks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.common import binary_parts, hint_small, saved, slices

WINDOW = 32
_GEAR = np.random.default_rng(20240229).integers(0, 2 ** 64, 256, dtype=np.uint64)


def cut_points(data: np.ndarray, mask_bits: int) -> np.ndarray:
    """Positions after which a chunk may end: where a hash of the last 32 bytes ends in zeros."""
    h = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        older = h[:-step] << np.uint64(step)
        h = h.copy()
        h[step:] += older
    return np.flatnonzero((h >> np.uint64(64 - mask_bits)) == 0) + 1


def chunk_bounds(data: np.ndarray, bounds: np.ndarray, mask_bits: int = 11, least: int = 256, most: int = 16_384):
    """Chunk ends of each text and how many chunks it has.

    A cut depends on the 32 bytes before it only, all of the same text, so
    equal passages are cut alike wherever they stand.  Chunks are 2 KB on
    average, ``least`` to ``most`` bytes long but for a text's last one.
    """
    ends, counts = [], []
    for first, last in slices(bounds):
        cuts = cut_points(data[bounds[first]:bounds[last]], mask_bits) + bounds[first]
        for start, stop in zip(bounds[first:last].tolist(), bounds[first + 1:last + 1].tolist()):
            n, at = 0, start
            for cut in cuts[np.searchsorted(cuts, start + least):np.searchsorted(cuts, stop)].tolist() + [stop]:
                if cut - at < least and cut < stop:
                    continue
                while cut - at > most:
                    at += most
                    ends.append(at)
                    n += 1
                if cut > at:
                    ends.append(cut)
                    n += 1
                at = cut
            counts.append(n)
    return np.array(ends, dtype=np.int64), np.array(counts, dtype=np.int64)


def _chunker(seed: int, digest):
    def chunk(texts: pa.Array) -> pa.Array:
        data, bounds = binary_parts(texts)
        ends, counts = chunk_bounds(data, bounds)
        edges = np.r_[0, ends]
        whole = memoryview(np.ascontiguousarray(data))
        ids = [digest(whole[a:b], seed) for a, b in zip(edges[:-1].tolist(), ends.tolist())]
        offsets = pa.array(np.r_[0, np.cumsum(counts)], pa.int32())
        chunks = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(whole)])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, pa.array(ids, pa.binary())), pa.ListArray.from_arrays(offsets, chunks)], ["ids", "chunks"])
    return F.arrow_udf(chunk, "struct<ids:array<binary>,chunks:array<binary>>")


def fingerprint(chunk, seed: int) -> bytes:
    return xxhash.xxh3_128_digest(chunk, seed)


def chunk_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=fingerprint) -> DataFrame:
    """Each row's text as ``chunks`` and their verified identifiers ``ids``, in order.

    Returns row (unique), doc_id, text_sha256, n_bytes, ids and chunks.  Two
    chunks have the same identifier only if their bytes are equal: the bytes
    of all identifiers that occur more than once are compared, and if one
    stands for different bytes, all are computed again with another seed.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    for seed in range(16):
        recipes = saved(docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.sha2(text.cast("binary"), 256).alias("text_sha256"),
            F.octet_length(text).cast("long").alias("n_bytes"), _chunker(seed, digest)(text).alias("c"))
            .select("row", "doc_id", "text_sha256", "n_bytes", "c.ids", "c.chunks"), "recipes")
        shared = (recipes.select(F.explode("ids").alias("id")).groupBy("id").count().where("count > 1").select("id"))
        shared = saved(shared, "shared-chunks")
        variants = (recipes.select(F.explode(F.arrays_zip("ids", "chunks")).alias("c")).select(F.col("c.ids").alias("id"), F.col("c.chunks").alias("chunk"))
                    .join(hint_small(shared, 500_000), "id", "left_semi").distinct())
        if variants.groupBy("id").count().where("count > 1").isEmpty():
            return recipes
    raise ValueError("the chunk digest gives different chunks the same identifier with every seed")


def restore_texts(recipes: DataFrame) -> DataFrame:
    """The texts of ``chunk_recipes``, put together again: row, doc_id, text."""
    joined = F.aggregate("chunks", F.lit(b""), lambda whole, part: F.concat(whole, part))
    return recipes.select("row", "doc_id", F.decode(joined, "UTF-8").alias("text"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept and text_sha256.

    Rows are equal when their ordered lists of chunk identifiers are; texts
    are cut once and only these short lists are shuffled.  Of each group
    the row with the largest doc_id is kept (any id beats null; of repeated
    rows exactly one).  A null text counts as empty.
    """
    recipes = chunk_recipes(docs, id_col, text_col).select("row", "doc_id", "text_sha256", "n_bytes", "ids")
    groups = (recipes.groupBy("n_bytes", "ids").agg(F.max(F.struct("doc_id", "row")).alias("best"), F.count("*").alias("group_size"))
              .where("group_size > 1"))
    alone = F.col("best").isNull()
    return (recipes.join(groups, ["n_bytes", "ids"], "left")
            .select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (alone | (F.col("row") == F.col("best.row"))).alias("kept"), "text_sha256"))

"""Helpers shared by the operators: tables, written intermediate results, checked broadcasts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.session import new_work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared working folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession, size: str = "8m") -> None:
    """Hand rows to Python workers in batches of about this size, however long the texts are.

    Workers are reused, and what one batch needed at most stays with them.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs.

    It deletes them when the driver collects garbage, which a driver with
    memory to spare seldom does; until then they fill the executors' disks.
    """
    spark.sparkContext._jvm.System.gc()


def row_key(doc_id: Column, text: Column) -> Column:
    """A 64-bit key of a row's id and text, equal only for repeated rows (up to hash collisions).

    Ids may be null or repeated, so they cannot attach a decision to its row alone.
    """
    return F.xxhash64(F.lit("row"), doc_id, doc_id.isNull(), text, text.isNull())


def small_enough(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, reading no more than that many."""
    return df.limit(max_rows + 1).count() <= max_rows


def hint_small(df: DataFrame, max_rows: int = 2_000_000, weight: Column | None = None) -> DataFrame:
    """Broadcast rows when a count proves that they are few; else leave a join that is shuffled or sized by Spark.

    For rows that hold arrays, ``weight`` gives the number of a row's entries, and ``max_rows`` bounds their sum.
    """
    if weight is None:
        return F.broadcast(df) if small_enough(df, max_rows) else df
    return F.broadcast(df) if (df.agg(F.sum(weight).alias("n")).first()["n"] or 0) <= max_rows else df


def binary_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow text or binary column and the row offsets into them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    if data is None or not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(bounds: np.ndarray, max_bytes: int = 1 << 20):
    """Cut rows into runs of about ``max_bytes``; a longer row is a run of its own."""
    start, rows = 0, len(bounds) - 1
    while start < rows:
        end = int(np.searchsorted(bounds, bounds[start] + max_bytes, side="right")) - 1
        end = min(max(end, start + 1), rows)
        yield start, end
        start = end

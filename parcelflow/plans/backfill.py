"""Recompute every batch output from the stored topic and the offset log.

A backfill replays the stream's recorded batches in one batch job: each
message is labelled with the batch that consumed it (a bucketed range
join against the offset log), and every output is written partitioned by
batch.  Only the batches recomputed are overwritten, so running the
backfill twice leaves the tables unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators.batching import assign_batches
from parcelflow.operators.decode import ENVELOPE_COLUMNS
from parcelflow.plans.outputs import SUMMARY_TABLES, rows_written, write_outputs
from parcelflow.schemas import TABLE_SCHEMAS
from parcelflow.session import new_work_dir
from parcelflow.sources.stores import table_path, written_once
from parcelflow.sources.tables import read_batch_log, read_messages


def stored_files(spark: SparkSession, root: str, names: list[str], batch_ids: DataFrame) -> DataFrame | None:
    """The files that hold rows of these batches (table_name, batch_id, file_path), or None without any table."""
    found = []
    for name in names:
        try:
            table = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            continue
        files = table.select(F.lit(name).alias("table_name"), "batch_id", "_metadata.file_path").distinct()
        found.append(files.join(batch_ids, "batch_id", "left_semi").select("table_name", "batch_id", "file_path"))
    return reduce(DataFrame.unionByName, found) if found else None


def run_backfill(spark: SparkSession, messages: DataFrame, batch_log: DataFrame, root: str,
                 tables: list[str] | None = None) -> DataFrame:
    """Write all outputs of every logged batch under ``root``; return rows per table and batch.

    Batches outside the log stay as they are.  A table that no longer has
    rows for a recomputed batch loses its old ones.
    """
    ids = batch_log.select("batch_id").distinct()
    names = ["raw_events", "shipments", "quarantine", "table_quarantine", *(SUMMARY_TABLES if tables is None else tables)]
    labelled = assign_batches(messages.select(*ENVELOPE_COLUMNS), batch_log)
    before = stored_files(spark, root, names, ids)
    if before is None:
        write_outputs(spark, labelled, root, batch_ids=ids, tables=tables, isolate_failures=False)
    else:
        with written_once(before, "files-before") as before:
            write_outputs(spark, labelled, root, batch_ids=ids, tables=tables, isolate_failures=False)
            # Writing a batch replaces its files, so a file that is still there belongs to a batch without rows.
            left = before.join(stored_files(spark, root, names, ids), before.columns, "left_semi").select("table_name", "batch_id").distinct()
            for name, batch in left.toLocalIterator():
                empty = spark.createDataFrame([], TABLE_SCHEMAS[name]).drop("batch_id")
                empty.write.mode("overwrite").parquet(f"{table_path(root, name)}/batch_id={batch}")
    return rows_written(spark, root).join(ids, "batch_id", "left_semi").select("table_name", "batch_id", "rows_written")


def batch_backfill(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Backfill from a data folder into ``root`` (a new shared folder by default)."""
    root = root or new_work_dir(spark, "backfill")
    return run_backfill(spark, read_messages(spark, data_dir), read_batch_log(spark, data_dir), root)

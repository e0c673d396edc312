"""Compaction of the shipment archive: few large files per day instead of small ones per batch.

The stream goes on writing each batch to a folder of its own.  A compaction
copies all archived rows to a new folder with one or a few files per day and
then writes a manifest: which files of the batch folders the copy stands for.
The manifest appears at once, so a reader sees the old files or the new copy,
never a mixture.  A batch written again later has files that no manifest
names; its rows then come from there, and those in the copy are left out.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.functions.numbers import exact_total
from parcelflow.plans import stored
from parcelflow.schemas import TABLE_SCHEMAS
from parcelflow.session import new_work_dir
from parcelflow.sources.stores import read_stored, table_path

# One task sorts the rows of a file, so this also bounds its memory.
ROWS_PER_FILE = 250_000
_MANIFEST = "turn int, copy string, batch_id long, file string"


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    """The newest manifest, or no rows before the first compaction."""
    try:
        found = spark.read.schema(_MANIFEST).parquet(table_path(root, "archive_manifests") + "/*")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], _MANIFEST)
    return found.where(F.col("turn") == (found.agg(F.max("turn")).first()[0] or 0))


def _batch_files(spark: SparkSession, root: str) -> DataFrame:
    """The files of the batch folders, from the listing alone: batch_id and file."""
    files = read_stored(spark, root, "shipments").inputFiles()
    rows = [(int(path.rsplit("/batch_id=", 1)[1].split("/")[0]), unquote(path)) for path in files if "/batch_id=" in path]
    return spark.createDataFrame(rows, "batch_id long, file string")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """All archived events with the columns of ``shipments``, each row once, compacted or not."""
    manifest = _manifest(spark, root).persist()
    try:
        copy = manifest.select("copy").first()
        if copy is None:
            return read_stored(spark, root, "shipments")
        fresh = [r["batch_id"] for r in _batch_files(spark, root).join(manifest, ["batch_id", "file"], "left_anti").select("batch_id").distinct().collect()]
    finally:
        manifest.unpersist()
    schema = TABLE_SCHEMAS["shipments"]
    kept = spark.read.schema(schema).parquet(f"{table_path(root, 'archive_copies')}/{copy['copy']}").select(schema.fieldNames())
    if not fresh:
        return kept
    # Only batches written since the last compaction are listed here, and only their folders are read.
    return kept.where(~F.col("batch_id").isin(fresh)).unionByName(read_stored(spark, root, "shipments").where(F.col("batch_id").isin(fresh)))


def compact_archive(spark: SparkSession, root: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Copy the archive under ``root`` into fewer files and let ``read_archive`` read those; return the copy with its file names.

    A day gets one file per ``rows_per_file`` rows, but never more files than
    it has batches.  The old files stay where they are: earlier readers may
    still use them, and the owner of the folder decides when they go.
    """
    files = _batch_files(spark, root).persist()
    rows = read_archive(spark, root).withColumn("archive_date", F.to_date("inserted_at"))
    days = rows.groupBy("archive_date").agg(F.count_distinct("batch_id").alias("batches"), F.count("*").alias("n"))
    days = days.select(F.col("archive_date").alias("day"), F.least("batches", F.ceil(F.col("n") / rows_per_file)).alias("parts"))
    # One row per day; the files of all days are numbered through, so that no task gets two by chance.
    days = days.withColumn("first_part", F.sum("parts").over(Window.orderBy("day")) - F.col("parts"))
    parted = (rows.join(F.broadcast(days), F.col("archive_date").eqNullSafe(F.col("day")))
              .withColumn("part", F.col("first_part") + F.pmod("batch_id", "parts")))
    copy = uuid.uuid4().hex
    target = f"{table_path(root, 'archive_copies')}/{copy}"
    tasks = max(1, int(days.agg(F.sum("parts")).first()[0] or 1))
    tasks = min(tasks, 10_000)
    (parted.repartitionById(tasks, F.pmod("part", F.lit(tasks)).cast("int")).sortWithinPartitions("archive_date", "part", "batch_id", "partition", "offset")
     .drop("day", "parts", "first_part", "part").write.partitionBy("archive_date").parquet(target))
    turn = (_manifest(spark, root).agg(F.max("turn")).first()[0] or 0) + 1
    (files.select(F.lit(turn).alias("turn"), F.lit(copy).alias("copy"), "batch_id", "file").coalesce(1)
     .write.parquet(f"{table_path(root, 'archive_manifests')}/{copy}"))
    files.unpersist()
    schema = T.StructType([*TABLE_SCHEMAS["shipments"], T.StructField("archive_date", T.DateType())])
    return spark.read.schema(schema).parquet(target).select("*", F.col("_metadata.file_path").alias("file"))


def archive_compaction(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Archive every logged batch, compact the archive, and report it by day as read back."""
    root = root or new_work_dir(spark, "compaction")
    stored.shipment_archive(spark, data_dir, root)
    return (compact_archive(spark, root).groupBy("archive_date")
            .agg(F.count_distinct("batch_id").alias("batches"), F.count("*").alias("events"), exact_total(F.col("sales")).alias("total_sales"),
                 F.count_distinct("file").alias("files")))

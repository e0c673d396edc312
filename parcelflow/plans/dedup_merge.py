"""Merge decoded events into a table holding each distinct payload once.

The merged table is keyed by the payload bytes.  Rows are spread over
``buckets`` folders by a hash of the payload, so a merge rewrites only the
buckets that incoming events change: the new events are combined with the
stored rows of those buckets, the first copy of every payload is kept
(earliest broker time, then partition, then offset), and the buckets are
written as a new version.  Readers always see the latest complete version
of each bucket, so a merge interrupted half-way changes nothing and
merging the same events again is a no-op: digests and positions alone are
compared to see what is new, and nothing is written.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.operators.analytics import first_copies, first_copy_key
from parcelflow.plans import tables as from_tables
from parcelflow.schemas import EVENT_FIELD_NAMES, EVENT_FIELDS
from parcelflow.session import new_work_dir

DEFAULT_BUCKETS = 64
_COLUMNS = ["partition", "offset", *EVENT_FIELD_NAMES]
MERGED_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
                             + [T.StructField(n, t) for n, t in EVENT_FIELDS])


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("raw_value"), F.lit(buckets)).cast("int")


def read_merged(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every bucket, with the payload and its first broker time."""
    try:
        stored = spark.read.parquet(f"{root}/data")
    except AnalysisException:
        return None
    latest = stored.groupBy("bucket").agg(F.max("version").alias("version"))
    return stored.join(F.broadcast(latest), ["bucket", "version"], "left_semi")


def _changed_buckets(incoming: DataFrame, current: DataFrame) -> list[int]:
    """The buckets in which some incoming payload is new or has an earlier first copy."""
    def firsts(rows: DataFrame, name: str) -> DataFrame:
        return (rows.select("bucket", F.unhex(F.sha2("raw_value", 256)).alias("digest"), first_copy_key().alias("first"))
                .groupBy("bucket", "digest").agg(F.min("first").alias(name)))

    found = firsts(incoming, "new").join(firsts(current, "old"), ["bucket", "digest"], "left")
    return [r["bucket"] for r in found.where("old IS NULL OR new < old").select("bucket").distinct().collect()]


def merge_events(spark: SparkSession, events: DataFrame, root: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Upsert decoded events (with raw_value and kafka_timestamp) into the merged table."""
    version = int(time.time() * 1000)
    incoming = events.select(*_COLUMNS, "raw_value", "kafka_timestamp").withColumn("bucket", _bucket(buckets))
    current = read_merged(spark, root)
    if current is not None:
        changed = _changed_buckets(incoming, current)
        if not changed:
            return
        incoming = incoming.where(F.col("bucket").isin(changed)).unionByName(
            current.where(F.col("bucket").isin(changed))
            .select(*_COLUMNS, "raw_value", "kafka_timestamp", "bucket"))
    merged = (first_copies(incoming.drop("bucket"))
              .withColumn("bucket", _bucket(buckets)).withColumn("version", F.lit(version)))
    (merged.write.mode("append").partitionBy("bucket", "version").parquet(f"{root}/data"))


def merged_table(spark: SparkSession, root: str) -> DataFrame:
    """The merged events: one row per distinct payload, from its first copy."""
    current = read_merged(spark, root)
    if current is None:
        return spark.createDataFrame([], MERGED_SCHEMA)
    return current.select(*_COLUMNS)


def shipment_dedup_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge every event of the topic, then merge them all again; read the table."""
    root = root or new_work_dir(spark, "merged")
    events = from_tables.all_events(spark, data_dir)
    merge_events(spark, events, root)
    merge_events(spark, events, root)
    return merged_table(spark, root)

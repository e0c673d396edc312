"""Session settings and the shared working folder.

The library never builds its own cluster session; jobs receive one.  Only
SQL settings that change results are pinned here (UTC session time zone);
performance settings (AQE, shuffle partitions) are recommended defaults a
deployment may override.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings for any deployment.  On a cluster also size
# spark.sql.shuffle.partitions to about the total executor cores times 2-4
# (adaptive execution coalesces small partitions and splits skewed ones).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Stored tables have a folder per batch.  By default, Spark lists each in a task of its own.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
    # A JSON object that repeats a name is still an object.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state (deduplication keys, carrier totals) lives in RocksDB
    # on local disk with changelog checkpoints, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings results depend on: UTC clocks, replay-safe overwrites, and repeated names in JSON.

    Tables of many batches also need their folders listed in few tasks.
    """
    for key in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode", "spark.sql.variant.allowDuplicateKeys",
                "spark.sql.sources.parallelPartitionDiscovery.parallelism"):
        spark.conf.set(key, RECOMMENDED_CONF[key])
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A local session for development and tests, with the recommended settings."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName("parcelflow")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, stream state and intermediate tables go here so that a lost
    executor never takes them along.  Raises when the setting is missing.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-folder of the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"

"""Order-item CSV files dropped into a folder, ingested as a stream.

The file source remembers processed files in its checkpoint, so a restart
never reads a file twice.  Each micro-batch is validated and typed with
the same expressions as the batch ingest; accepted events and rejects are
written under the micro-batch id, replacing that id's rows on a rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelflow.operators import ingest
from parcelflow.schemas import ORDER_ITEM_COLUMNS
from parcelflow.sources.csv_files import CSV_OPTIONS, conform_order_items, order_item_csv_schema


def order_item_file_stream(spark: SparkSession, folder: str, header: list[str] | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw order-item cells from CSV files with a known header."""
    reader = spark.readStream.schema(order_item_csv_schema(header or ORDER_ITEM_COLUMNS)).options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform_order_items(reader.csv(folder))


def start_file_ingest(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Write accepted events to ``root/events`` and rejects to ``root/rejects``."""
    def step(batch_df: DataFrame, epoch: int) -> None:
        classified = ingest.classify(batch_df).persist()
        try:
            (classified.where(F.col("reason_column").isNull())
             .select("order_item_id", *ingest.event_fields(), F.lit(epoch).alias("epoch"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("epoch").parquet(f"{root}/events"))
            (classified.where(F.col("reason_column").isNotNull())
             .select("order_item_id", "reason_column", F.lit(epoch).alias("epoch"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("epoch").parquet(f"{root}/rejects"))
        finally:
            classified.unpersist()

    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def ingested_events(spark: SparkSession, root: str) -> DataFrame:
    """Accepted events written by the file stream so far."""
    return spark.read.parquet(f"{root}/events").drop("epoch")

"""Order-item ingest and publishing jobs over a data folder or CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import ingest
from parcelflow.session import new_work_dir
from parcelflow.sources.csv_files import read_order_item_csv
from parcelflow.sources.tables import read_order_items
from parcelflow.sources.topic import publish, read_envelopes


def event_from_order_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of the accepted export rows."""
    return ingest.accepted_events(read_order_items(spark, data_dir))


def reject_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected export rows with the first failing column."""
    return ingest.rejected_rows(read_order_items(spark, data_dir))


def ingest_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input, accepted and rejected export rows."""
    return ingest.ingest_accounting(read_order_items(spark, data_dir))


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted export rows as JSON event text."""
    return ingest.encode_events(ingest.accepted_events(read_order_items(spark, data_dir)))


def export_carrier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier performance straight from the export."""
    return ingest.carrier_report(ingest.accepted_events(read_order_items(spark, data_dir)))


def export_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 categories by sales straight from the export."""
    return ingest.category_report(ingest.accepted_events(read_order_items(spark, data_dir)))


def run_ingest(spark: SparkSession, order_items: DataFrame, root: str) -> DataFrame:
    """Write accepted events and rejected rows under ``root``; return the accepted events.

    The counts are read back from what was written, so the report always
    agrees with the stored tables.
    """
    classified = ingest.classify(order_items)
    (classified.where(F.col("reason_column").isNull())
     .select("order_item_id", *ingest.event_fields()).write.mode("overwrite").parquet(f"{root}/events"))
    (classified.where(F.col("reason_column").isNotNull())
     .select(*order_items.columns, "reason_column").write.mode("overwrite").parquet(f"{root}/rejects"))
    accepted = spark.read.parquet(f"{root}/events")
    rejected = spark.read.parquet(f"{root}/rejects")
    acc = accepted.agg(F.count(F.lit(1)).alias("accepted_rows"))
    rejected_rows = rejected.agg(F.count(F.lit(1))).scalar()
    (acc.withColumn("rejected_rows", rejected_rows)
     .select((F.col("accepted_rows") + F.col("rejected_rows")).alias("total_rows"), "accepted_rows",
             "rejected_rows",
             F.coalesce(F.try_divide(F.col("accepted_rows") * 100.0,
                                     F.col("accepted_rows") + F.col("rejected_rows")), F.lit(0.0))
             .alias("accepted_pct"))
     .write.mode("overwrite").parquet(f"{root}/accounting"))
    return accepted


def order_item_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The whole ingest job over the export of a data folder."""
    root = root or new_work_dir(spark, "ingest")
    return run_ingest(spark, read_order_items(spark, data_dir), root)


def ingest_csv(spark: SparkSession, csv_path: str, root: str) -> DataFrame:
    """The whole ingest job over order-item CSV files."""
    return run_ingest(spark, read_order_item_csv(spark, csv_path), root)


def run_publish(spark: SparkSession, order_items: DataFrame, target: str, root: str, **sink_options) -> DataFrame:
    """Publish each accepted row as one JSON event to ``target``.

    The rows are classified once: ``root`` keeps the accepted events, the
    rejected rows with their reason, and the accounting (total, accepted,
    rejected), which is returned as stored.
    """
    accepted = run_ingest(spark, order_items, root)
    publish(ingest.encode_events(accepted), target, **sink_options)
    return spark.read.parquet(f"{root}/accounting")


def topic_sink(spark: SparkSession, data_dir: str, target: str | None = None, root: str | None = None) -> DataFrame:
    """Publish the export's accepted events to an envelope folder and read the messages back."""
    target = target or new_work_dir(spark, "topic")
    run_publish(spark, read_order_items(spark, data_dir), target, root or new_work_dir(spark, "publish"))
    return read_envelopes(spark, target).select("key", "value", "topic", "partition", "offset", "timestamp")


def topic_publish(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The whole producer job; returns the published messages (key, value, topic)."""
    return topic_sink(spark, data_dir, target).select("key", "value", "topic")

"""Jobs over stored outputs: sinks, scans, replay-safe rewrites, bootstrap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import records, reports, summaries
from parcelflow.operators.contract import refused_rows
from parcelflow.operators.decode import decode_events, distinct_messages, quarantined, usable
from parcelflow.operators.reports import latest_stats
from parcelflow.plans import tables as from_tables
from parcelflow.schemas import DOCUMENT_COLLECTIONS, RELATIONAL_TABLES
from parcelflow.session import new_work_dir
from parcelflow.sources.stores import bootstrap, read_stored, rows_per_batch, write_batches, write_many, written_once
from parcelflow.sources.tables import read_messages


def write_documents(batched_messages: DataFrame, root: str, fmt: str = "parquet",
                    options: dict | None = None) -> None:
    """Write the four document outputs of the given batches to named collections.

    The messages are decoded and written once; the four collections are
    made from that table, concurrently.
    """
    with written_once(batched_messages, "decoded") as decoded:
        events = usable(decoded)
        write_many({"raw_events": records.raw_archive(decoded),
                    "shipments": records.shipment_archive(events),
                    "carrier_aggregations": summaries.carrier_aggregations(events),
                    "category_aggregations": summaries.category_aggregations(events)}, root, fmt, options)


def document_sink(spark: SparkSession, data_dir: str, root: str | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Write the document collections for every logged batch and count them back."""
    root = root or new_work_dir(spark, "documents")
    write_documents(from_tables.batched_messages(spark, data_dir), root, fmt)
    return rows_per_batch(spark, root, DOCUMENT_COLLECTIONS, label="collection", fmt=fmt)


def write_relational(events: DataFrame, root: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write the eight relational tables for the given batches, money rounded to cents.

    Rows that a table refuses go to the quarantine table with the reason.
    The events are written once, and the tables are made from them by
    concurrent jobs; the first failing write fails the call.
    """
    with written_once(events, "events") as events:
        frames = {name: (records.delayed_shipments(events) if name == "delayed_shipments"
                         else summaries.LEVEL_ONE[name](events)) for name in RELATIONAL_TABLES}
        write_many(frames | {"table_quarantine": refused_rows(events)}, root, fmt, options)


def relational_sink(spark: SparkSession, data_dir: str, root: str | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Create the tables, write all batches, and count rows stored per table and batch."""
    root = root or new_work_dir(spark, "relational")
    bootstrap(spark, root, RELATIONAL_TABLES)
    write_relational(from_tables.batched_events(spark, data_dir), root, fmt)
    return rows_per_batch(spark, root, RELATIONAL_TABLES)


def summary_table_scan(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store carrier_performance for every batch, then read it back as stored."""
    root = root or new_work_dir(spark, "summaries")
    write_batches(from_tables.carrier_performance(spark, data_dir), root, "carrier_performance")
    return read_stored(spark, root, "carrier_performance")


def summary_replay_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write every batch, rewrite every batch, rewrite the last batch again; read back.

    Each write replaces the rows of the batches it carries, so the stored
    table equals a single write regardless of repetitions.
    """
    root = root or new_work_dir(spark, "replay")
    table = from_tables.carrier_performance(spark, data_dir)
    write_batches(table, root, "carrier_performance")
    write_batches(table, root, "carrier_performance")
    last = table.agg(F.max("batch_id").alias("batch_id"))
    write_batches(table.join(last, "batch_id", "left_semi"), root, "carrier_performance")
    return read_stored(spark, root, "carrier_performance")


def table_bootstrap(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create every output table empty, then load the batches of a data folder.

    Returns the headline twice: read from the freshly created tables (all
    zeros, no batch yet) and after every batch of the folder is written.
    """
    root = root or new_work_dir(spark, "bootstrap")
    bootstrap(spark, root)
    # The headline of the empty tables is written out before any batch lands.
    (latest_stats(read_stored(spark, root, "shipment_stats")).withColumn("stage", F.lit("created"))
     .write.mode("overwrite").parquet(f"{root}/headline_created"))
    before = spark.read.parquet(f"{root}/headline_created")
    write_relational(from_tables.batched_events(spark, data_dir), root)
    after = latest_stats(read_stored(spark, root, "shipment_stats")).withColumn("stage", F.lit("loaded"))
    return before.unionByName(after).select("stage", *[c for c in after.columns if c != "stage"])


def _store(spark: SparkSession, name: str, rows: DataFrame, root: str | None) -> DataFrame:
    root = root or new_work_dir(spark, name)
    write_batches(rows, root, name)
    return read_stored(spark, root, name)


def stored_level_one(spark: SparkSession, data_dir: str, name: str, root: str | None = None) -> DataFrame:
    """Write one per-batch table (partitioned by batch) with its refused rows; read it back."""
    root = root or new_work_dir(spark, name)
    events = from_tables.batched_events(spark, data_dir)
    write_batches(refused_rows(events, [name]), root, "table_quarantine")
    return _store(spark, name, summaries.LEVEL_ONE[name](events), root)


def carrier_performance(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The carrier table as stored: partitioned by batch, refused modes quarantined."""
    return stored_level_one(spark, data_dir, "carrier_performance", root)


def category_analytics(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The category table as stored: partitioned by batch, refused categories quarantined."""
    return stored_level_one(spark, data_dir, "category_analytics", root)


def raw_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The raw archive as stored, partitioned by batch (a rerun replaces its batches)."""
    return _store(spark, "raw_events", from_tables.raw_archive(spark, data_dir), root)


def shipment_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The event archive as stored, partitioned by batch (a rerun replaces its batches)."""
    return _store(spark, "shipments", from_tables.shipment_archive(spark, data_dir), root)


def table_contract(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write what every table accepts and, to the quarantine table, what it refuses; return the latter as stored."""
    root = root or new_work_dir(spark, "table-contract")
    write_relational(from_tables.batched_events(spark, data_dir), root)
    return read_stored(spark, root, "table_quarantine").select("table_name", "partition", "offset", "reason")


def quarantine_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write every unusable message with its raw value and reason; count them by reason."""
    root = root or new_work_dir(spark, "quarantine")
    messages = read_messages(spark, data_dir)
    rows = quarantined(decode_events(distinct_messages(messages))).select(
        "raw_value", "topic", "partition", "offset", "kafka_timestamp", "reason")
    rows.write.mode("overwrite").parquet(f"{root}/quarantine")
    return (spark.read.parquet(f"{root}/quarantine").groupBy("reason")
            .agg(F.count(F.lit(1)).alias("messages")))


# Cross-batch reports and the stored table each one reads.
STORED_REPORTS = {
    "latest_stats": ("shipment_stats", latest_stats),
    "carrier_rollup": ("carrier_performance", reports.carrier_rollup),
    "top_categories": ("category_analytics", reports.top_categories),
    "top_cities": ("city_stats", reports.top_cities),
    "hourly_series": ("hourly_shipments", reports.hourly_series),
    "route_rollup": ("route_analytics", reports.route_rollup),
    "recent_shipments": ("shipments", reports.recent_shipments),
    "recent_delayed": ("delayed_shipments", reports.recent_delayed),
    "stream_live_rollup": ("shipment_stats", reports.live_rollup),
}


def report_from_store(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A cross-batch report computed from the tables stored under ``root``.

    This is how a dashboard or API reads the system: the summaries the
    stream or a backfill wrote, not the raw topic.
    """
    if name in ("kpi_shares", "active_carriers", "category_sales_share", "carrier_scorecard"):
        base = {"kpi_shares": "latest_stats", "active_carriers": "carrier_rollup",
                "category_sales_share": "top_categories", "carrier_scorecard": "carrier_rollup"}[name]
        derived = {"kpi_shares": reports.kpi_shares, "active_carriers": reports.active_carriers,
                   "category_sales_share": reports.category_sales_share,
                   "carrier_scorecard": reports.carrier_scorecard}[name]
        return derived(report_from_store(spark, root, base))
    table, build = STORED_REPORTS[name]
    return build(read_stored(spark, root, table))

"""Parquet tables of a data folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.schemas import BATCH_LOG_SCHEMA, ENVELOPE_SCHEMA, ORDER_ITEM_SCHEMA

MESSAGES = "shipment_messages"
BATCH_LOG = "stream_batches"
ORDER_ITEMS = "order_item_export"

_SCHEMAS = {MESSAGES: ENVELOPE_SCHEMA, BATCH_LOG: BATCH_LOG_SCHEMA, ORDER_ITEMS: ORDER_ITEM_SCHEMA}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir``; known tables use their declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed ``shipments`` topic: one row per message copy."""
    return read_table(spark, base_dir, MESSAGES)


def read_batch_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stream's offset log: one row per micro-batch and partition."""
    return read_table(spark, base_dir, BATCH_LOG)


def read_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order-item export as raw text cells."""
    return read_table(spark, base_dir, ORDER_ITEMS)

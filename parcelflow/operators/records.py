"""Per-message records of each batch: the raw archive, the event archive and
late-item alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.operators.contract import accepted_for
from parcelflow.schemas import EVENT_FIELD_NAMES


def raw_archive(batched_messages: DataFrame) -> DataFrame:
    """Every consumed message, decodable or not, with the batch clock.

    The message key is not kept (the producer never sets one).
    """
    return batched_messages.select(
        "raw_value", "topic", "partition", "offset", "kafka_timestamp",
        F.col("batch_ts").alias("processed_at"), "batch_id")


def shipment_archive(events: DataFrame) -> DataFrame:
    """Every decoded event with its insertion time; retried payloads stay."""
    return events.select(*EVENT_FIELD_NAMES, F.col("batch_ts").alias("inserted_at"),
                         "batch_id", "partition", "offset")


def delayed_shipments(events: DataFrame) -> DataFrame:
    """Alert rows for late items that pass the alert table's column rules.

    ``delay_days`` is the real shipping time as the alert table has always
    held it; ``days_over_schedule`` is the delay beyond the scheduled days.
    """
    return accepted_for(events, "delayed_shipments").select(
        "shipment_id", "order_id", F.col("customer_fname").alias("customer_name"),
        "customer_city", F.col("shipping_mode").alias("carrier"), "shipping_mode",
        F.col("delivery_status").alias("status"),
        F.col("days_for_shipping_real").alias("delay_days"),
        (F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled"))
        .alias("days_over_schedule"),
        "late_delivery_risk", F.col("batch_ts").alias("detected_at"), "batch_id",
        "partition", "offset")

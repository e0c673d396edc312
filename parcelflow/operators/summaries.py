"""Level 1: summaries of one micro-batch, for every batch at once.

Every function takes batched events (the output of
``decode.batched_events``: event fields plus ``batch_id`` and the batch
clock ``batch_ts``) and groups by ``batch_id`` in addition to its own keys.
A backfill therefore computes all batches in one shuffle, and a streaming
``foreachBatch`` only has to supply the two batch columns.

All aggregates are hash aggregates with map-side partial aggregation, so a
hot key (one city holding a tenth of all events) is combined before the
shuffle.  Money is summed as an exact decimal and rounded half away from
zero to cents once per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.events import count_where, event_time, is_late, is_on_time
from parcelflow.functions.numbers import exact_total, money, round_money, safe_pct
from parcelflow.operators.contract import accepted_for

DAYS = "days_for_shipping_real"
_BATCH = ["batch_id", "batch_ts"]


def _n():
    return F.count(F.lit(1))


def by_mode(events: DataFrame) -> DataFrame:
    """Per batch and shipping mode: every measure the three mode tables need."""
    return (events.groupBy(*_BATCH, "shipping_mode")
            .agg(_n().alias("n"), F.avg(DAYS).alias("avg_days"), count_where(is_late()).alias("late"),
                 exact_total(F.col("sales")).alias("sales"),
                 round_money(F.sum(money(F.col("sales")))).alias("sales_cents")))


def by_category(events: DataFrame) -> DataFrame:
    """Per batch and category: every measure the two category tables need."""
    return (events.groupBy(*_BATCH, "category_name")
            .agg(_n().alias("n"), exact_total(F.col("sales")).alias("sales"),
                 round_money(F.sum(money(F.col("sales")))).alias("sales_cents"),
                 F.avg("order_item_quantity").alias("avg_quantity"),
                 round_money(F.avg(money(F.col("product_price")))).alias("price_cents")))


def by_batch(events: DataFrame) -> DataFrame:
    """Per batch: every measure of the totals row and the hourly row."""
    return (events.groupBy(*_BATCH)
            .agg(_n().alias("n"), count_where(is_on_time()).alias("delivered"),
                 count_where(is_late()).alias("delayed"), F.avg(DAYS).alias("avg_days"),
                 round_money(F.sum(money(F.col("sales")))).alias("sales_cents")))


# The tables' column rules test only their group keys, so they are applied
# to the aggregated rows: the same rows as filtering events first.

def carrier_aggregations_of(modes: DataFrame) -> DataFrame:
    return modes.select("batch_id", "shipping_mode", F.col("n").alias("shipment_count"),
                        F.col("avg_days").alias("avg_delivery_days"), F.col("sales").alias("total_sales"),
                        F.col("batch_ts").alias("updated_at"))


def carrier_performance_of(modes: DataFrame) -> DataFrame:
    return accepted_for(modes, "carrier_performance").select(
        "batch_id", F.col("shipping_mode").alias("carrier_name"), F.col("n").alias("total_shipments"),
        F.col("avg_days").alias("avg_delivery_days"),
        safe_pct(F.col("late"), F.col("n")).alias("on_time_rate"),
        F.col("late").alias("delayed_shipments"), F.col("batch_ts").alias("updated_at"))


def shipping_mode_stats_of(modes: DataFrame) -> DataFrame:
    return accepted_for(modes, "shipping_mode_stats").select(
        "batch_id", "shipping_mode", F.col("n").alias("total_shipments"),
        F.col("avg_days").alias("avg_delivery_days"), F.col("sales_cents").alias("total_sales"),
        F.col("batch_ts").alias("updated_at"))


def category_aggregations_of(categories: DataFrame) -> DataFrame:
    return categories.select("batch_id", "category_name", F.col("n").alias("shipment_count"),
                             F.col("sales").alias("total_sales"), "avg_quantity",
                             F.col("batch_ts").alias("updated_at"))


def category_analytics_of(categories: DataFrame) -> DataFrame:
    return accepted_for(categories, "category_analytics").select(
        "batch_id", "category_name", F.col("n").alias("total_shipments"),
        F.col("sales_cents").alias("total_sales"), "avg_quantity", F.col("price_cents").alias("avg_price"),
        F.col("batch_ts").alias("updated_at"))


def shipment_stats_of(batches: DataFrame) -> DataFrame:
    """One totals row per batch with events.

    ``delivered`` counts only on-time items, so early, late and cancelled
    items all fall in ``in_transit``; this is the stored definition.
    """
    return batches.select(
        "batch_id", F.col("batch_ts").alias("timestamp"), F.col("n").alias("total_shipments"), "delivered",
        (F.col("n") - F.col("delivered")).alias("in_transit"), "delayed",
        F.coalesce(F.col("avg_days"), F.lit(0.0)).alias("avg_delivery_days"),
        F.coalesce(safe_pct(F.col("delivered"), F.col("n")), F.lit(0.0)).alias("on_time_delivery_rate"))


def hourly_shipments_of(batches: DataFrame) -> DataFrame:
    """Per batch, filed under the processing hour of the batch clock."""
    return batches.select("batch_id", F.date_trunc("hour", F.col("batch_ts")).alias("hour_timestamp"),
                          F.col("n").alias("shipment_count"), F.col("sales_cents").alias("total_sales"),
                          F.col("batch_ts").alias("created_at"))


def carrier_aggregations(events: DataFrame) -> DataFrame:
    """Document collection: per batch and shipping mode (null is a group)."""
    return carrier_aggregations_of(by_mode(events))


def category_aggregations(events: DataFrame) -> DataFrame:
    """Document collection: per batch and product category (null is a group)."""
    return category_aggregations_of(by_category(events))


def carrier_performance(events: DataFrame) -> DataFrame:
    """Per batch and carrier (shipping mode).

    ``on_time_rate`` holds the late percentage, as the stored table always
    has; ``analytics.carrier_punctuality`` names the shares honestly.
    """
    return carrier_performance_of(by_mode(accepted_for(events, "carrier_performance")))


def category_analytics(events: DataFrame) -> DataFrame:
    """Per batch and category; sales and mean price rounded to cents."""
    return category_analytics_of(by_category(accepted_for(events, "category_analytics")))


def city_stats(events: DataFrame) -> DataFrame:
    """Per batch and customer city, state and country."""
    return (accepted_for(events, "city_stats")
            .groupBy(*_BATCH, "customer_city", "customer_state", "customer_country")
            .agg(_n().alias("total_shipments"),
                 round_money(F.sum(money(F.col("sales")))).alias("total_sales"),
                 F.avg(DAYS).alias("avg_delivery_days"))
            .select("batch_id", F.col("customer_city").alias("city_name"),
                    F.col("customer_state").alias("state"), F.col("customer_country").alias("country"),
                    "total_shipments", "total_sales", "avg_delivery_days",
                    F.col("batch_ts").alias("updated_at")))


def route_analytics(events: DataFrame) -> DataFrame:
    """Per batch and route: order city as origin, customer city as destination."""
    return (accepted_for(events, "route_analytics")
            .groupBy(*_BATCH, "order_city", "customer_city")
            .agg(_n().alias("shipment_count"), F.avg(DAYS).alias("avg_delivery_days"),
                 round_money(F.sum(money(F.col("sales")))).alias("total_sales"))
            .select("batch_id", F.col("order_city").alias("origin_city"),
                    F.col("customer_city").alias("destination_city"), "shipment_count",
                    "avg_delivery_days", "total_sales", F.col("batch_ts").alias("updated_at")))


def hourly_shipments_event_time(events: DataFrame) -> DataFrame:
    """Per batch and hour of each event's own producer clock."""
    timed = events.withColumn("_hour", F.date_trunc("hour", event_time(F.col("timestamp"))))
    return (timed.where(F.col("_hour").isNotNull())
            .groupBy(*_BATCH, "_hour")
            .agg(_n().alias("shipment_count"),
                 round_money(F.sum(money(F.col("sales")))).alias("total_sales"))
            .select("batch_id", F.col("_hour").alias("hour_timestamp"), "shipment_count",
                    "total_sales", F.col("batch_ts").alias("created_at")))


def shipment_stats(events: DataFrame) -> DataFrame:
    """One totals row per batch with events."""
    return shipment_stats_of(by_batch(events))


def hourly_shipments(events: DataFrame) -> DataFrame:
    """Per batch: event count and sales under the processing hour of the batch."""
    return hourly_shipments_of(by_batch(events))


def shipping_mode_stats(events: DataFrame) -> DataFrame:
    """Per batch and shipping mode, with sales rounded to cents."""
    return shipping_mode_stats_of(by_mode(accepted_for(events, "shipping_mode_stats")))


def batch_row_counts(events: DataFrame) -> DataFrame:
    """Per batch: events archived and late items alerted (before length rules)."""
    return (events.groupBy("batch_id")
            .agg(_n().alias("shipments_written"), count_where(is_late()).alias("delayed_written")))


# Tables derived from each shared aggregate.
SHARED = {
    "by_mode": (by_mode, {"carrier_aggregations": carrier_aggregations_of,
                          "carrier_performance": carrier_performance_of,
                          "shipping_mode_stats": shipping_mode_stats_of}),
    "by_category": (by_category, {"category_aggregations": category_aggregations_of,
                                  "category_analytics": category_analytics_of}),
    "by_batch": (by_batch, {"shipment_stats": shipment_stats_of, "hourly_shipments": hourly_shipments_of}),
}

LEVEL_ONE = {
    "shipment_stats": shipment_stats,
    "carrier_performance": carrier_performance,
    "category_analytics": category_analytics,
    "city_stats": city_stats,
    "route_analytics": route_analytics,
    "hourly_shipments": hourly_shipments,
    "shipping_mode_stats": shipping_mode_stats,
    "carrier_aggregations": carrier_aggregations,
    "category_aggregations": category_aggregations,
}

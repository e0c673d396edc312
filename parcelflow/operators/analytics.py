"""Analyses of the event stream beyond the stored summaries.

Status mix, days over schedule, order-level roll-ups, producer lag,
retried payloads, consumer lag and sketch-based approximations.  All are
grouped aggregates with map-side combining; none gathers a group in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.events import count_where, event_time, is_late, is_on_time
from parcelflow.functions.numbers import safe_pct
from parcelflow.operators.batching import assign_batches
from parcelflow.operators.contract import accepted_for
from parcelflow.schemas import EVENT_FIELD_NAMES

LATE_AFTER_SECONDS = 3600
BROADCAST_PARTITIONS = 100_000


def status_flags(events: DataFrame) -> DataFrame:
    """Each event's on-time and late flags; a null field gives false."""
    return events.select("partition", "offset", is_on_time().alias("is_on_time"),
                         is_late().alias("is_late"))


def status_mix_by_carrier(events: DataFrame) -> DataFrame:
    """Events per (shipping mode, delivery status) and their share of the mode.

    The window runs over the aggregated pairs, partitioned by mode; a mode
    has only as many rows as it has distinct status spellings.
    """
    pairs = events.groupBy("shipping_mode", "delivery_status").agg(F.count(F.lit(1)).alias("events"))
    mode_total = F.sum("events").over(Window.partitionBy("shipping_mode"))
    return pairs.select("shipping_mode", "delivery_status", "events",
                        safe_pct(F.col("events"), mode_total).alias("pct_of_mode"))


def days_over_schedule_by_carrier(events: DataFrame) -> DataFrame:
    """Late items per mode with mean real days and mean days beyond schedule."""
    late = events.where(is_late() & F.col("shipping_mode").isNotNull())
    over = F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled")
    return (late.groupBy("shipping_mode")
            .agg(F.count(F.lit(1)).alias("late_items"),
                 F.avg("days_for_shipping_real").alias("avg_delay_days"),
                 F.avg(over).alias("avg_days_over_schedule")))


def order_level_rollup(events: DataFrame) -> DataFrame:
    """Order items rolled up to orders (retried payloads count as items)."""
    return (events.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("item_events"), F.sum("sales").alias("total_sales"),
                 count_where(is_late()).alias("late_items"),
                 F.min("batch_id").alias("first_batch_id")))


def late_event_lag(events: DataFrame) -> DataFrame:
    """Per topic partition: how far producer clocks trail broker append times."""
    et = event_time(F.col("timestamp"))
    lag = (F.unix_micros(F.col("kafka_timestamp")) - F.unix_micros(et)) / F.lit(1e6)
    timed = events.select("partition", et.alias("et"), lag.alias("lag"))
    return (timed.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count("et").alias("timed_events"),
                 count_where(F.col("lag") > LATE_AFTER_SECONDS).alias("late_events"),
                 count_where(F.col("lag") < 0).alias("ahead_events"),
                 F.max("lag").alias("max_lag_seconds")))


# The first copy of a payload is the one with the earliest broker time,
# then the smallest partition, then the smallest offset.  The three are
# packed into one decimal(38,0) (microseconds, 7 digits of partition, 15
# digits of offset) so that ``min`` finds the first copy inside a hash
# aggregate; a struct-valued min_by would force a sort of every event.
_PARTITION_DIGITS = 7
_OFFSET_DIGITS = 15


def _power_of_ten(digits: int) -> F.Column:
    return F.expr(f"CAST(1{'0' * digits} AS DECIMAL(38,0))")


def first_copy_key() -> F.Column:
    micros = F.unix_micros(F.col("kafka_timestamp")).cast("decimal(38,0)")
    return (micros * _power_of_ten(_PARTITION_DIGITS + _OFFSET_DIGITS)
            + F.col("partition").cast("decimal(38,0)") * _power_of_ten(_OFFSET_DIGITS)
            + F.col("offset").cast("decimal(38,0)")).cast("decimal(38,0)")


def _unpack_first(key: F.Column) -> list[F.Column]:
    offset_mod = _power_of_ten(_OFFSET_DIGITS)
    part_mod = _power_of_ten(_PARTITION_DIGITS)
    return [F.pmod(F.floor(key / offset_mod), part_mod).cast("int").alias("partition"),
            F.pmod(key, offset_mod).cast("bigint").alias("offset")]


def producer_retry_duplicates(events: DataFrame) -> DataFrame:
    """Payloads sent more than once: the first copy's position and the copy count.

    Events are grouped by their exact value bytes.  The shipment id is a
    function of the payload, so it joins the grouping key instead of
    needing a first() over strings.
    """
    return (events.withColumn("_first", first_copy_key())
            .groupBy("raw_value", "shipment_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("_first").alias("_first"))
            .where(F.col("copies") >= 2)
            .select(*_unpack_first(F.col("_first")), "shipment_id", "copies"))


def first_copies(events: DataFrame) -> DataFrame:
    """One row per distinct payload, taken from its first copy.

    All 27 decoded fields are functions of the payload bytes, so they are
    grouping keys next to it; only the position of the first copy is
    aggregated.
    """
    return (events.withColumn("_first", first_copy_key())
            .groupBy("raw_value", *EVENT_FIELD_NAMES)
            .agg(F.min("_first").alias("_first"), F.min("kafka_timestamp").alias("kafka_timestamp"))
            .select(*_unpack_first(F.col("_first")), *EVENT_FIELD_NAMES, "raw_value", "kafka_timestamp"))


def consumer_lag(messages: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Per partition: committed and logged ends, newest offset, uncommitted messages.

    The log side is one row per partition; it is joined to the messages on
    the partition before a single aggregate counts pending messages.
    """
    log = (batch_log.groupBy("partition")
           .agg(F.max(F.when(F.col("committed_at").isNotNull(), F.col("end_offset")))
                .alias("committed_end_offset"),
                F.max("end_offset").alias("logged_end_offset")))
    msgs = messages.select("topic", "partition", "offset").distinct()
    ends = log.select("partition", "committed_end_offset")
    # One row per topic partition; broadcast after checking the count, else
    # a shuffle join whose hot partitions adaptive execution splits.
    if ends.limit(BROADCAST_PARTITIONS + 1).count() <= BROADCAST_PARTITIONS:
        ends = F.broadcast(ends)
    else:
        ends = ends.hint("merge")
    with_log = msgs.join(ends, "partition", "left")
    pending = count_where(F.col("committed_end_offset").isNull()
                          | (F.col("offset") >= F.col("committed_end_offset")))
    per_part = (with_log.groupBy("partition")
                .agg((F.max("offset") + 1).alias("latest_offset"), pending.alias("pending_messages")))
    return (log.join(per_part, "partition", "full_outer")
            .select("partition", "committed_end_offset", "logged_end_offset", "latest_offset",
                    F.coalesce(F.col("pending_messages"), F.lit(0)).alias("pending_messages")))


def lost_messages(messages: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Per logged range: messages expected, found and lost, and the first lost offset.

    The first lost offset is the start of the range or follows a found message, so
    only those offsets are looked up: no range is sorted or written out.
    """
    keys = ["batch_id", "topic", "partition"]
    log = batch_log.select(*keys, "start_offset", "end_offset").distinct()
    present = messages.select("topic", "partition", "offset").distinct()
    found = assign_batches(present, batch_log).select(*keys, "offset").distinct()
    next_offsets = (found.withColumn("offset", F.col("offset") + 1)
                    .unionByName(log.select(*keys, F.col("start_offset").alias("offset"))))
    first_gap = (next_offsets.join(present, ["topic", "partition", "offset"], "left_anti")
                 .groupBy(*keys).agg(F.min("offset").alias("gap")))
    counts = found.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    expected, n = F.col("end_offset") - F.col("start_offset"), F.coalesce("n", F.lit(0))
    return (log.join(counts, keys, "left").join(first_gap, keys, "left")
            .select(*keys, expected.alias("expected_messages"), n.alias("found_messages"),
                    (expected - n).alias("lost_messages"),
                    F.when(F.col("gap") < F.col("end_offset"), F.col("gap")).alias("first_lost_offset")))


def delivery_days_percentiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of real shipping days per mode.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges summaries across partitions; rank error is about 1/accuracy.
    """
    vals = events.where(F.col("shipping_mode").isNotNull() & F.col("days_for_shipping_real").isNotNull())
    q = F.percentile_approx("days_for_shipping_real", [0.5, 0.9, 0.99], accuracy)
    return (vals.groupBy("shipping_mode").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("shipping_mode", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def distinct_orders_per_carrier(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct order ids per mode, and exact event counts."""
    modes = events.where(F.col("shipping_mode").isNotNull())
    return (modes.groupBy("shipping_mode")
            .agg(F.approx_count_distinct("order_id", rsd).cast("double").alias("distinct_orders"),
                 F.count(F.lit(1)).alias("events"), F.count("order_id").alias("_with_order"))
            .where(F.col("_with_order") > 0).drop("_with_order"))


def top_products(events: DataFrame, k: int = 20) -> DataFrame:
    """The k most shipped products by event count.

    Counts are exact: a grouped count combines map-side, so the shuffle
    carries one row per product and task, and exact counts satisfy any
    approximation bound.
    """
    counts = (events.where(F.col("product_name").isNotNull())
              .groupBy("product_name").agg(F.count(F.lit(1)).alias("approx_count")))
    return counts.orderBy(F.col("approx_count").desc(), F.col("product_name").asc()).limit(k)


def carrier_punctuality(events: DataFrame) -> DataFrame:
    """Per carrier: late and punctual shares under names that say what they are.

    ``late_rate`` is what the stored ``on_time_rate`` column holds;
    ``not_late_rate`` is its complement and ``on_time_share`` the share of
    items whose status is exactly 'Shipping on time'.
    """
    from_rules = events.where(F.col("shipping_mode").isNotNull() & (F.length("shipping_mode") <= 100))
    return (from_rules.groupBy(F.col("shipping_mode").alias("carrier_name"))
            .agg(F.count(F.lit(1)).alias("shipments"), count_where(is_late()).alias("late_items"),
                 count_where(is_on_time()).alias("on_time_items"))
            .select("carrier_name", "shipments",
                    safe_pct(F.col("late_items"), F.col("shipments")).alias("late_rate"),
                    safe_pct(F.col("shipments") - F.col("late_items"), F.col("shipments")).alias("not_late_rate"),
                    safe_pct(F.col("on_time_items"), F.col("shipments")).alias("on_time_share")))


def category_late_rate(events: DataFrame) -> DataFrame:
    """Per product category: events, late items and the late share."""
    return (events.where(F.col("category_name").isNotNull())
            .groupBy("category_name")
            .agg(F.count(F.lit(1)).alias("events"), count_where(is_late()).alias("late_items"))
            .withColumn("late_rate", safe_pct(F.col("late_items"), F.col("events"))))


def late_hotspots(events: DataFrame, min_events: int = 5) -> DataFrame:
    """Routes with late items, most of them first; routes with fewer than ``min_events`` events are left out."""
    return (accepted_for(events, "route_analytics")
            .groupBy(F.col("order_city").alias("origin_city"), F.col("customer_city").alias("destination_city"))
            .agg(F.count("*").alias("shipment_count"), count_where(is_late()).alias("late_items"))
            .where((F.col("shipment_count") >= min_events) & (F.col("late_items") > 0))
            .withColumn("late_rate", safe_pct(F.col("late_items"), F.col("shipment_count")))
            .orderBy(F.col("late_items").desc(), "origin_city", "destination_city"))


def categories_ordered_together(order_items: DataFrame) -> DataFrame:
    """Pairs of categories that share an order, with their lift over chance.

    An order counts a category once, so even an order with very many items
    has no more pairs than there are pairs of categories.
    """
    held = order_items.where("category_name is not null").select("order_id", "category_name").distinct()
    orders = held.agg(F.count_distinct("order_id")).scalar()
    each = held.groupBy("category_name").agg(F.count("*").alias("orders"))
    pairs = (held.select("order_id", F.col("category_name").alias("category_a"))
             .join(held.select("order_id", F.col("category_name").alias("category_b")), "order_id")
             .where("category_a < category_b").groupBy("category_a", "category_b").agg(F.count("*").alias("orders_together")))
    side = lambda name: each.select(F.col("category_name").alias(f"category_{name}"), F.col("orders").alias(f"orders_{name}"))
    lift = F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(side("a"), "category_a").join(side("b"), "category_b")
            .select("category_a", "category_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))

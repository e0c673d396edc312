"""Jobs that compute one output from the raw tables of a data folder.

Each function takes a session and the folder holding the landed topic
(``shipment_messages``), the stream's offset log (``stream_batches``) and
the order-item export, and returns a DataFrame.  Nothing is collected: the
caller decides whether to write, show or count the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import analytics, audits, decode, records, reports, risk_model, summaries
from parcelflow.operators.contract import refused_rows
from parcelflow.operators.batching import assign_batches
from parcelflow.schemas import EVENT_FIELD_NAMES
from parcelflow.session import new_work_dir
from parcelflow.sources.tables import read_batch_log, read_messages, read_order_items


# The event fields each per-batch table reads; no others are shuffled for it.
_BATCH_FIELDS = ["delivery_status", "late_delivery_risk", "days_for_shipping_real", "sales"]
_MODE_FIELDS = ["shipping_mode", "late_delivery_risk", "days_for_shipping_real", "sales"]
_CATEGORY_FIELDS = ["category_name", "order_item_quantity", "product_price", "sales"]
FIELDS_READ = {
    "shipment_stats": _BATCH_FIELDS,
    "hourly_shipments": _BATCH_FIELDS,
    "carrier_performance": _MODE_FIELDS,
    "shipping_mode_stats": _MODE_FIELDS,
    "carrier_aggregations": _MODE_FIELDS,
    "category_analytics": _CATEGORY_FIELDS,
    "category_aggregations": _CATEGORY_FIELDS,
    "city_stats": ["customer_city", "customer_state", "customer_country", "days_for_shipping_real", "sales"],
    "route_analytics": ["order_city", "customer_city", "days_for_shipping_real", "sales"],
}


def batched_events(spark: SparkSession, data_dir: str, fields: list[str] | None = None) -> DataFrame:
    """Usable events of every logged batch, labelled with batch id and clock; all fields by default."""
    return decode.batched_events(read_messages(spark, data_dir), read_batch_log(spark, data_dir), fields)


def _from_newest_batches(spark: SparkSession, data_dir: str, build: Callable[[DataFrame], DataFrame], rows: int,
                         fields: list[str] | None = None, batches: int = 4) -> DataFrame:
    """``build`` over the events of the newest batches that together give ``rows`` rows.

    The search starts with the newest few batches of the offset log and goes
    further back only while they give too few rows, in the end to all of them.  Only
    messages from the first offset of those batches on are read.
    """
    messages, log = read_messages(spark, data_dir), read_batch_log(spark, data_dir)
    clock = F.unix_micros("planned_at")
    clocks = log.where("end_offset > start_offset and planned_at is not null").select(clock.alias("clock")).distinct()
    while True:
        newest = clocks.orderBy(F.col("clock").desc()).limit(batches).agg(F.count("*").alias("n"), F.min("clock").alias("since")).first()
        if newest["n"] < batches:
            return build(decode.batched_events(messages, log, fields))
        recent = log.where((clock >= newest["since"]) & (F.col("end_offset") > F.col("start_offset")))
        first = recent.agg(F.min("start_offset")).first()[0]
        found = build(decode.batched_events(messages.where(F.col("offset") >= first), recent, fields))
        if found.limit(rows).count() >= rows:
            return found
        batches *= 8


def batched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages of every logged batch, decoded, usable or not."""
    return decode.batched_messages(read_messages(spark, data_dir), read_batch_log(spark, data_dir))


def all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable events of the whole topic, logged batches or not."""
    return decode.events(read_messages(spark, data_dir))


# --- decoding ---------------------------------------------------------------

def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message with its envelope and the 27 typed event fields."""
    return decode.decode_events(decode.distinct_messages(read_messages(spark, data_dir)))


def status_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time and late flags of every event of the topic."""
    return analytics.status_flags(all_events(spark, data_dir))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable distinct messages counted by reason."""
    return decode.quarantine_report(read_messages(spark, data_dir))


# --- level 1 ----------------------------------------------------------------

def _level_one(name):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return summaries.LEVEL_ONE[name](batched_events(spark, data_dir, FIELDS_READ[name]))
    job.__name__ = name
    job.__doc__ = f"The {name} table for every logged batch."
    return job


shipment_stats = _level_one("shipment_stats")
carrier_performance = _level_one("carrier_performance")
category_analytics = _level_one("category_analytics")
city_stats = _level_one("city_stats")
route_analytics = _level_one("route_analytics")
hourly_shipments = _level_one("hourly_shipments")
shipping_mode_stats = _level_one("shipping_mode_stats")
carrier_aggregations = _level_one("carrier_aggregations")
category_aggregations = _level_one("category_aggregations")


def hourly_shipments_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and hour of the events' own clock: count and sales in cents."""
    return summaries.hourly_shipments_event_time(batched_events(spark, data_dir, ["timestamp", "sales"]))


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: events archived and late items alerted."""
    return summaries.batch_row_counts(batched_events(spark, data_dir, ["late_delivery_risk"]))


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every consumed message of the logged batches with its batch clock."""
    return records.raw_archive(batched_messages(spark, data_dir))


def shipment_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded event of the logged batches with its insertion time."""
    return records.shipment_archive(batched_events(spark, data_dir))


def delayed_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-item alerts of the logged batches that pass the alert table's rules."""
    return records.delayed_shipments(batched_events(spark, data_dir))


def table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events each relational table refuses, with the reason."""
    return refused_rows(batched_events(spark, data_dir)).drop("batch_id")


# --- level 2 ----------------------------------------------------------------

def latest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals row of the newest batch, or zeros."""
    return reports.latest_stats(
        _from_newest_batches(spark, data_dir, summaries.shipment_stats, 1, FIELDS_READ["shipment_stats"]))


def carrier_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier report across batches (plain means of batch means)."""
    return reports.carrier_rollup(carrier_performance(spark, data_dir))


def carrier_rollup_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier report with event-level means."""
    return reports.carrier_rollup_weighted(batched_events(spark, data_dir, _MODE_FIELDS))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 categories by summed stored sales."""
    return reports.top_categories(category_analytics(spark, data_dir))


def top_categories_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 categories with event-level mean quantity and price."""
    return reports.top_categories_weighted(batched_events(spark, data_dir, _CATEGORY_FIELDS))


def kpi_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered and delayed shares of the newest batch, to one decimal."""
    return reports.kpi_shares(latest_stats(spark, data_dir))


def active_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of carriers in the carrier report."""
    return reports.active_carriers(carrier_rollup(spark, data_dir))


def category_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales shares of the first six top categories among themselves."""
    return reports.category_sales_share(top_categories(spark, data_dir))


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier report for display with a good or warning flag."""
    return reports.carrier_scorecard(carrier_rollup(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 customer cities by shipments, ranked."""
    return reports.top_cities(city_stats(spark, data_dir))


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments and sales per processing hour, in time order."""
    return reports.hourly_series(hourly_shipments(spark, data_dir))


def hourly_series_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments and sales per event-time hour, in time order."""
    return reports.hourly_series(hourly_shipments_event_time(spark, data_dir))


def route_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route list across batches, busiest first."""
    return reports.route_rollup(route_analytics(spark, data_dir))


def recent_shipments(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most recently archived events."""
    return reports.recent_shipments(_from_newest_batches(spark, data_dir, records.shipment_archive, k), k)


def recent_delayed(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most recently detected late items."""
    return reports.recent_delayed(_from_newest_batches(spark, data_dir, records.delayed_shipments, k), k)


def shipment_detail(spark: SparkSession, data_dir: str, shipment_id: str | None = None) -> DataFrame:
    """Archived events of one shipment; by default the first archived shipment."""
    if shipment_id is None:
        shipment_id = reports.first_shipment_id(batched_events(spark, data_dir, ["shipment_id"]))
    # Parsed before copies are removed, so that only the wanted events are shuffled for that.
    events = batched_events(spark, data_dir, EVENT_FIELD_NAMES)
    return reports.shipment_detail(records.shipment_archive(events), shipment_id)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest batch totals and shares with the number of active carriers."""
    return reports.dashboard_kpis(batched_events(
        spark, data_dir, ["shipping_mode", "delivery_status", "late_delivery_risk"]))


def stream_live_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running shipment and late totals after each batch."""
    return reports.live_rollup(shipment_stats(spark, data_dir))


# --- analytics over events --------------------------------------------------

def days_over_schedule_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late items per mode with mean real days and days over schedule."""
    return analytics.days_over_schedule_by_carrier(batched_events(
        spark, data_dir, ["shipping_mode", "late_delivery_risk", "days_for_shipping_real", "days_for_shipment_scheduled"]))


def order_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order items rolled up to orders."""
    return analytics.order_level_rollup(batched_events(spark, data_dir, ["order_id", "sales", "late_delivery_risk"]))


def status_mix_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per mode and delivery status with the share of the mode."""
    return analytics.status_mix_by_carrier(batched_events(spark, data_dir, ["shipping_mode", "delivery_status"]))


def late_event_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: how far producer clocks trail broker times."""
    return analytics.late_event_lag(all_events(spark, data_dir))


def producer_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads sent more than once, with their first copy."""
    return analytics.producer_retry_duplicates(all_events(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: committed and logged ends, newest offset, pending messages."""
    return analytics.consumer_lag(read_messages(spark, data_dir), read_batch_log(spark, data_dir))


def lost_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that logged batches should hold but the topic had already lost."""
    return analytics.lost_messages(read_messages(spark, data_dir), read_batch_log(spark, data_dir))


def delivery_days_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of real days per mode."""
    return analytics.delivery_days_percentiles(batched_events(
        spark, data_dir, ["shipping_mode", "days_for_shipping_real"]))


def distinct_orders_per_carrier_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct orders per mode."""
    return analytics.distinct_orders_per_carrier(batched_events(spark, data_dir, ["shipping_mode", "order_id"]))


def top_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most shipped products."""
    return analytics.top_products(batched_events(spark, data_dir, ["product_name"]))


def stream_skip_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches that write any output: those whose ranges hold a message."""
    labelled = assign_batches(read_messages(spark, data_dir).select("topic", "partition", "offset"),
                              read_batch_log(spark, data_dir))
    return labelled.select("batch_id").distinct()


def late_delivery_risk_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on earlier batches, store the model, score the held-out later batches."""
    model_path = model_path or new_work_dir(spark, "risk-model")
    path = new_work_dir(spark, "risk-events")
    batched_events(spark, data_dir, risk_model.FIELDS).write.parquet(path)
    events = spark.read.parquet(path)
    log = read_batch_log(spark, data_dir)
    risk_model.train(events, log, model_path)
    return risk_model.score(risk_model.held_out(events, log), model_path)


def carrier_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier: late, not-late and on-time shares under honest names."""
    return analytics.carrier_punctuality(batched_events(
        spark, data_dir, ["shipping_mode", "late_delivery_risk", "delivery_status"]))


def category_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: events, late items and the late share."""
    return analytics.category_late_rate(batched_events(spark, data_dir, ["category_name", "late_delivery_risk"]))


def route_late_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes with the most late items among those with at least 5 events."""
    return analytics.late_hotspots(batched_events(spark, data_dir, ["order_city", "customer_city", "late_delivery_risk"]))


def categories_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of product categories found in the same orders."""
    return analytics.categories_ordered_together(read_order_items(spark, data_dir))


def event_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field names and value kinds of all incoming objects against the declared event fields."""
    return audits.event_fields(decode.distinct_messages(read_messages(spark, data_dir)))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of carriers, categories, places and statuses, each with its usual form."""
    return audits.name_variants(all_events(spark, data_dir))

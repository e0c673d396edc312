"""From order-item rows (raw text cells) to typed shipment events.

Validation and typing are one ``select`` of built-in expressions: no row
leaves the JVM.  A row is rejected when one of the four whole-number cells
is missing or not a number, or when one of the four money cells holds text
that is not a number; the first failing column is the reason.  Accepted
rows map to the event fields, integers truncated toward zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.numbers import is_number_text, number_value, whole_number_value, safe_pct
from parcelflow.operators.reports import carrier_rollup_weighted, top_categories_weighted
from parcelflow.schemas import EVENT_FIELD_NAMES, EVENT_SCHEMA, SHIPMENT_CREATED

# Cells that must hold a whole number (checked first, in this order) and
# cells that may be blank but must otherwise be numbers.
WHOLE_NUMBER_CELLS = ["order_item_quantity", "days_for_shipping_real",
                      "days_for_shipment_scheduled", "late_delivery_risk"]
MONEY_CELLS = ["product_price", "sales", "order_item_discount", "order_item_profit_ratio"]
CHECK_ORDER = WHOLE_NUMBER_CELLS + MONEY_CELLS

# Event fields copied from another export column.
_COPIED_FROM = {"shipment_id": "order_id", "delivery_date": "delivery_status"}
ISO_CLOCK_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def rejection_reason() -> Column:
    """The first column that keeps the row from becoming an event, or null."""
    expr = None
    for c in CHECK_ORDER:
        cell = F.col(c)
        if c in WHOLE_NUMBER_CELLS:
            bad = whole_number_value(cell).isNull()
        else:
            bad = cell.isNotNull() & ~is_number_text(cell)
        expr = F.when(bad, F.lit(c)) if expr is None else expr.when(bad, F.lit(c))
    return expr


def _field(name: str, dtype) -> Column:
    source = F.col(_COPIED_FROM.get(name, name))
    if name in WHOLE_NUMBER_CELLS:
        return whole_number_value(source).alias(name)
    if name in MONEY_CELLS:
        return number_value(source).alias(name)
    return source.cast(dtype).alias(name)


def event_fields(clock: Column | None = None) -> list[Column]:
    """The event fields of an accepted row; ``timestamp`` only when a clock is given."""
    cols = []
    for f in EVENT_SCHEMA.fields:
        if f.name == "timestamp":
            if clock is not None:
                cols.append(F.date_format(clock, ISO_CLOCK_FORMAT).alias("timestamp"))
        elif f.name == "event_type":
            cols.append(F.lit(SHIPMENT_CREATED).alias("event_type"))
        else:
            cols.append(_field(f.name, f.dataType))
    return cols


def classify(order_items: DataFrame) -> DataFrame:
    """Input rows with a ``reason_column`` (null when accepted)."""
    return order_items.withColumn("reason_column", rejection_reason())


def accepted_events(order_items: DataFrame, clock: Column | None = None) -> DataFrame:
    """One event per accepted row, keyed by the order item code."""
    return (classify(order_items).where(F.col("reason_column").isNull())
            .select("order_item_id", *event_fields(clock)))


def rejected_rows(order_items: DataFrame) -> DataFrame:
    """One row per rejected input row with the first failing column."""
    return classify(order_items).where(F.col("reason_column").isNotNull()).select(
        "order_item_id", "reason_column")


def ingest_accounting(order_items: DataFrame) -> DataFrame:
    """Input, accepted and rejected row counts and the accepted percentage."""
    counted = classify(order_items).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("reason_column").isNull(), F.lit(1))).alias("accepted_rows"))
    return counted.select(
        "total_rows", "accepted_rows", (F.col("total_rows") - F.col("accepted_rows")).alias("rejected_rows"),
        F.coalesce(safe_pct(F.col("accepted_rows"), F.col("total_rows")), F.lit(0.0)).alias("accepted_pct"))


def encode_events(events: DataFrame, clock: Column | None = None) -> DataFrame:
    """Serialise events as JSON objects with all 27 fields, nulls written as null.

    ``events`` holds typed event fields (``accepted_events``); the producer
    clock is stamped now unless the events already carry a ``timestamp``.
    """
    if "timestamp" not in events.columns:
        clock = F.current_timestamp() if clock is None else clock
        events = events.withColumn("timestamp", F.date_format(clock, ISO_CLOCK_FORMAT))
    body = F.struct(*[F.col(n) for n in EVENT_FIELD_NAMES])
    keep = [c for c in ("order_item_id",) if c in events.columns]
    return events.select(*keep, F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def carrier_report(events: DataFrame) -> DataFrame:
    """Carrier performance straight from typed events, without the stream."""
    return carrier_rollup_weighted(events)


def category_report(events: DataFrame, k: int = 20) -> DataFrame:
    """Top k categories by sales straight from typed events (one batch)."""
    return top_categories_weighted(events.withColumn("batch_id", F.lit(0).cast("bigint")), k)

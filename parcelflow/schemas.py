"""Declared schemas of every input, event and output table.

Tables are declared here once so that readers never infer types, an output
that was never written still reads back with its columns, and the key
length rules of each summary table live next to its columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 fields of a shipment event, in wire order, with their types.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("shipment_id", T.StringType()),
    ("order_id", T.StringType()),
    ("order_date", T.StringType()),
    ("shipping_date", T.StringType()),
    ("delivery_date", T.StringType()),
    ("product_name", T.StringType()),
    ("category_name", T.StringType()),
    ("product_price", T.DoubleType()),
    ("order_item_quantity", T.IntegerType()),
    ("customer_fname", T.StringType()),
    ("customer_lname", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_state", T.StringType()),
    ("customer_country", T.StringType()),
    ("shipping_mode", T.StringType()),
    ("order_city", T.StringType()),
    ("order_state", T.StringType()),
    ("order_country", T.StringType()),
    ("days_for_shipment_scheduled", T.IntegerType()),
    ("days_for_shipping_real", T.IntegerType()),
    ("delivery_status", T.StringType()),
    ("late_delivery_risk", T.IntegerType()),
    ("sales", T.DoubleType()),
    ("order_item_discount", T.DoubleType()),
    ("order_item_profit_ratio", T.DoubleType()),
    ("timestamp", T.StringType()),
    ("event_type", T.StringType()),
]

EVENT_FIELD_NAMES: list[str] = [name for name, _ in EVENT_FIELDS]
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])
DOUBLE_EVENT_FIELDS = [n for n, t in EVENT_FIELDS if isinstance(t, T.DoubleType)]
INT_EVENT_FIELDS = [n for n, t in EVENT_FIELDS if isinstance(t, T.IntegerType)]

# Constant event type written by the producer.
SHIPMENT_CREATED = "SHIPMENT_CREATED"
# The only two delivery predicates the reports use.
ON_TIME_STATUS = "Shipping on time"

# The message envelope as a topic reader sees it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# One row per micro-batch and topic partition: the offset log of the stream.
BATCH_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("start_offset", T.LongType(), True),
    T.StructField("end_offset", T.LongType(), True),
    T.StructField("planned_at", T.TimestampType(), True),
    T.StructField("committed_at", T.TimestampType(), True),
])

# Columns of the order-item export, in the order the export delivers them.
ORDER_ITEM_COLUMNS: list[str] = [
    "order_item_id", "type", "days_for_shipping_real", "days_for_shipment_scheduled",
    "benefit_per_order", "sales_per_customer", "delivery_status", "late_delivery_risk",
    "category_id", "category_name", "customer_city", "customer_country", "customer_fname",
    "customer_id", "customer_lname", "customer_segment", "customer_state", "customer_zipcode",
    "department_name", "market", "order_city", "order_country", "order_customer_id",
    "order_date", "order_id", "order_item_discount", "order_item_discount_rate",
    "order_item_product_price", "order_item_profit_ratio", "order_item_quantity", "sales",
    "order_item_total", "order_region", "order_state", "order_status", "product_card_id",
    "product_name", "product_price", "shipping_date", "shipping_mode",
]

ORDER_ITEM_SCHEMA = T.StructType(
    [T.StructField("order_item_id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in ORDER_ITEM_COLUMNS[1:]]
)


_SIMPLE_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "double": T.DoubleType(), "timestamp": T.TimestampType(), "boolean": T.BooleanType(),
    "binary": T.BinaryType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def _struct(spec: str) -> T.StructType:
    """Build a schema from ``name type, ...`` without needing a session."""
    fields, depth, start = [], 0, 0
    for i, ch in enumerate(spec + ","):
        depth += ch == "("
        depth -= ch == ")"
        if ch == "," and depth == 0:
            name, typ = spec[start:i].strip().split(" ", 1)
            fields.append(T.StructField(name.strip("`"), _type(typ.strip()), True))
            start = i + 1
    return T.StructType(fields)


_EVENT_DDL = ", ".join(f"`{n}` {t.simpleString()}" for n, t in EVENT_FIELDS)

# Output tables, keyed by name.  Relational tables carry batch_id so a batch
# can be replaced as a unit; document collections keep their free shape.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "shipment_stats": _struct(
        "batch_id bigint, timestamp timestamp, total_shipments bigint, delivered bigint, "
        "in_transit bigint, delayed bigint, avg_delivery_days double, on_time_delivery_rate double"),
    "carrier_performance": _struct(
        "batch_id bigint, carrier_name string, total_shipments bigint, avg_delivery_days double, "
        "on_time_rate double, delayed_shipments bigint, updated_at timestamp"),
    "category_analytics": _struct(
        "batch_id bigint, category_name string, total_shipments bigint, total_sales decimal(18,2), "
        "avg_quantity double, avg_price decimal(18,2), updated_at timestamp"),
    "city_stats": _struct(
        "batch_id bigint, city_name string, state string, country string, total_shipments bigint, "
        "total_sales decimal(18,2), avg_delivery_days double, updated_at timestamp"),
    "route_analytics": _struct(
        "batch_id bigint, origin_city string, destination_city string, shipment_count bigint, "
        "avg_delivery_days double, total_sales decimal(18,2), updated_at timestamp"),
    "hourly_shipments": _struct(
        "batch_id bigint, hour_timestamp timestamp, shipment_count bigint, "
        "total_sales decimal(18,2), created_at timestamp"),
    "shipping_mode_stats": _struct(
        "batch_id bigint, shipping_mode string, total_shipments bigint, avg_delivery_days double, "
        "total_sales decimal(18,2), updated_at timestamp"),
    "delayed_shipments": _struct(
        "shipment_id string, order_id string, customer_name string, customer_city string, "
        "carrier string, shipping_mode string, status string, delay_days int, "
        "days_over_schedule int, late_delivery_risk int, detected_at timestamp, batch_id bigint, "
        "partition int, offset bigint"),
    "carrier_aggregations": _struct(
        "batch_id bigint, shipping_mode string, shipment_count bigint, avg_delivery_days double, "
        "total_sales double, updated_at timestamp"),
    "category_aggregations": _struct(
        "batch_id bigint, category_name string, shipment_count bigint, total_sales double, "
        "avg_quantity double, updated_at timestamp"),
    "raw_events": _struct(
        "raw_value string, topic string, partition int, offset bigint, kafka_timestamp timestamp, "
        "processed_at timestamp, batch_id bigint"),
    "shipments": _struct(
        _EVENT_DDL + ", inserted_at timestamp, batch_id bigint, partition int, offset bigint"),
    "quarantine": _struct(
        "raw_value string, topic string, partition int, offset bigint, kafka_timestamp timestamp, "
        "reason string, batch_id bigint"),
    "table_quarantine": _struct(
        "table_name string, partition int, offset bigint, reason string, batch_id bigint"),
    "live_headline": _struct(
        "batch_id bigint, cumulative_shipments bigint, cumulative_delayed bigint, "
        "latest_on_time_delivery_rate double"),
    "batch_report": _struct(
        "batch_id bigint, messages bigint, events bigint, quarantined bigint, delayed bigint"),
}

# Tables that hold one row per batch and group (relational summaries).
RELATIONAL_TABLES = [
    "shipment_stats", "carrier_performance", "category_analytics", "city_stats",
    "route_analytics", "hourly_shipments", "shipping_mode_stats", "delayed_shipments",
]
# Schemaless collections of the document store.
DOCUMENT_COLLECTIONS = ["raw_events", "shipments", "carrier_aggregations", "category_aggregations"]

# Column rules of the relational tables: required (non-null) key columns and
# maximum text lengths, as the table definitions declare them.
#   table -> list of (event column, max characters, null refused)
TABLE_KEY_RULES: dict[str, list[tuple[str, int, bool]]] = {
    "carrier_performance": [("shipping_mode", 100, True)],
    "shipping_mode_stats": [("shipping_mode", 50, True)],
    "category_analytics": [("category_name", 150, True)],
    "city_stats": [("customer_city", 100, True), ("customer_state", 100, False),
                   ("customer_country", 100, False)],
    "route_analytics": [("order_city", 100, True), ("customer_city", 100, True)],
    "delayed_shipments": [("shipment_id", 100, True), ("customer_city", 100, False),
                          ("shipping_mode", 50, False), ("delivery_status", 50, False)],
}

"""Order-item validation, typing, encoding and the CSV reader."""

import pytest
from pyspark.sql import functions as F

from parcelflow.operators import decode, ingest
from parcelflow.plans.ingest import run_publish, topic_sink
from parcelflow.schemas import ENVELOPE_SCHEMA, EVENT_FIELD_NAMES, ORDER_ITEM_COLUMNS, ORDER_ITEM_SCHEMA
from parcelflow.sources.csv_files import read_order_item_csv, write_order_item_csv
from parcelflow.sources.tables import read_order_items

# Made-up cell values of one valid export row.
GOOD = {"order_item_quantity": "2", "days_for_shipping_real": "3", "days_for_shipment_scheduled": "4",
        "late_delivery_risk": "1", "product_price": "10.5", "sales": "21", "order_item_discount": "0",
        "order_item_profit_ratio": "0.1", "order_id": "77", "delivery_status": "Late delivery",
        "shipping_mode": "First Class"}


def _items(spark, rows):
    full = [tuple([i] + [r.get(c, GOOD.get(c)) for c in ORDER_ITEM_COLUMNS[1:]]) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, ORDER_ITEM_SCHEMA)


@pytest.mark.parametrize("cells, reason", [
    ({}, None),
    ({"order_item_quantity": " 3.7 "}, None),
    ({"order_item_quantity": "-2.5e0"}, None),
    ({"sales": "NaN", "product_price": None}, None),
    ({"order_item_quantity": None}, "order_item_quantity"),
    ({"order_item_quantity": "n/a", "sales": "$12.00"}, "order_item_quantity"),
    ({"days_for_shipping_real": "NaN"}, "days_for_shipping_real"),
    ({"late_delivery_risk": "three"}, "late_delivery_risk"),
    ({"days_for_shipment_scheduled": "1d"}, "days_for_shipment_scheduled"),
    ({"sales": "1,204.50"}, "sales"),
    ({"product_price": "Infinity"}, "product_price"),
    ({"order_item_profit_ratio": "0x10"}, "order_item_profit_ratio"),
])
def test_reject_reason(spark, cells, reason):
    got = ingest.classify(_items(spark, [cells])).collect()[0]["reason_column"]
    assert got == reason


def test_typed_fields(spark):
    rows = ingest.accepted_events(_items(spark, [{"order_item_quantity": " 3.7 ", "sales": "NaN"},
                                                 {"order_item_quantity": "-2.5"}])).orderBy("order_item_id").collect()
    assert rows[0]["order_item_quantity"] == 3 and rows[0]["sales"] is None
    assert rows[1]["order_item_quantity"] == -2
    assert rows[0]["shipment_id"] == "77" and rows[0]["delivery_date"] == "Late delivery"
    assert rows[0]["event_type"] == "SHIPMENT_CREATED"


def test_accounting_adds_up(spark, sf001):
    items = read_order_items(spark, sf001)
    acc = ingest.ingest_accounting(items).collect()[0]
    assert acc["accepted_rows"] + acc["rejected_rows"] == acc["total_rows"] == items.count()
    assert ingest.accepted_events(items).count() == acc["accepted_rows"]
    assert ingest.rejected_rows(items).count() == acc["rejected_rows"]


def test_encode_then_decode_gives_the_fields_back(spark, sf001):
    events = ingest.accepted_events(read_order_items(spark, sf001))
    encoded = ingest.encode_events(events)
    envelope = encoded.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"),
                              F.lit("shipments").alias("topic"), F.lit(0).alias("partition"),
                              F.col("order_item_id").alias("offset"), F.current_timestamp().alias("timestamp"))
    decoded = decode.decode_events(envelope).withColumnRenamed("offset", "order_item_id")
    fields = [n for n in EVENT_FIELD_NAMES if n != "timestamp"]
    left = events.select("order_item_id", *fields)
    right = decoded.select("order_item_id", *fields)
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0
    keys = encoded.select(F.json_object_keys("value").alias("k")).first()["k"]
    assert sorted(keys) == sorted(EVENT_FIELD_NAMES)


def test_csv_round_trip(spark, sf001, workdir):
    items = read_order_items(spark, sf001)
    write_order_item_csv(items, f"{workdir}/csv", files=3)
    back = read_order_item_csv(spark, f"{workdir}/csv").select(*items.columns)
    assert back.count() == items.count()
    assert items.exceptAll(back).count() == 0 and back.exceptAll(items).count() == 0


def test_csv_odd_cells_and_headers(spark, workdir):
    # Made-up export lines: Latin-1 text, a quoted comma, a doubled quote, a line break.
    header = ",".join(["  Order_Item_ID "] + [c.upper() for c in ORDER_ITEM_COLUMNS[1:]])
    cells = ["5"] + ["" for _ in ORDER_ITEM_COLUMNS[1:]]
    cells[ORDER_ITEM_COLUMNS.index("customer_city")] = '" México, ""Centro""\nNorte "'
    path = f"{workdir}/odd.csv"
    with open(path.replace("file:", ""), "wb") as fh:
        fh.write((header + "\n" + ",".join(cells) + "\n").encode("latin-1"))
    row = read_order_item_csv(spark, path).collect()[0]
    assert row["order_item_id"] == 5
    assert row["customer_city"] == ' México, "Centro"\nNorte '
    assert row["sales"] is None


def test_publish_to_folder_and_read_back(spark, sf0001, workdir):
    messages = topic_sink(spark, sf0001, f"{workdir}/topic")
    accepted = ingest.accepted_events(read_order_items(spark, sf0001)).count()
    assert messages.count() == accepted
    assert messages.where(F.col("key").isNotNull() | (F.col("topic") != "shipments")).count() == 0
    assert messages.select("partition", "offset").distinct().count() == accepted
    assert decode.events(messages.withColumn("timestampType", F.lit(0))
                         .select(*ENVELOPE_SCHEMA.fieldNames())).count() == accepted


def test_publishing_keeps_rejects_and_counts(spark, workdir):
    items = _items(spark, [{}, {"sales": "$12.00"}, {}])
    counts = run_publish(spark, items, f"{workdir}/topic", f"{workdir}/kept").first()
    assert (counts["total_rows"], counts["accepted_rows"], counts["rejected_rows"]) == (3, 2, 1)
    assert [r["reason_column"] for r in spark.read.parquet(f"{workdir}/kept/rejects").collect()] == ["sales"]
    assert spark.read.parquet(f"{workdir}/topic").count() == 2

"""The six-row golden fixture: per-batch summaries and their cross-batch reports."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcelflow.operators import records, reports, summaries
from parcelflow.schemas import EVENT_FIELDS

# Made-up events: two unequal batches so means of batch means differ from true means.
GOLDEN = [
    (0, 0, "100", "Standard Class", "Shoes", 50.0, 2, "Austin", "Lima", 4, 6, "Late delivery", 1, 100.0),
    (0, 1, "100", "Standard Class", "Bags", 20.0, 1, "Austin", "Lima", 4, 6, "Late delivery", 1, 20.0),
    (0, 2, "101", "Standard Class", "Shoes", 30.0, 1, "Boston", "Oslo", 4, 3, "Advance shipping", 0, 30.0),
    (0, 3, "102", "First Class", "Bags", 20.0, 3, "Austin", "Oslo", 1, 1, "Shipping on time", 0, 60.0),
    (1, 4, "103", "Standard Class", "Shoes", 70.0, 1, "Boston", "Lima", 4, 4, "Shipping on time", 0, 70.0),
    (1, 5, "104", "First Class", "Bags", 10.0, 4, "Austin", "Lima", 1, 2, "Shipping canceled", 0, 40.0),
]
COLS = ["batch_id", "offset", "shipment_id", "shipping_mode", "category_name", "product_price",
        "order_item_quantity", "customer_city", "order_city", "days_for_shipment_scheduled",
        "days_for_shipping_real", "delivery_status", "late_delivery_risk", "sales"]
CLOCK = {0: dt.datetime(2025, 3, 3, 10, 0), 1: dt.datetime(2025, 3, 3, 11, 30)}


@pytest.fixture(scope="module")
def events(spark):
    df = spark.createDataFrame(GOLDEN, COLS)
    typed = {n: t for n, t in EVENT_FIELDS}
    cols = []
    for name, dtype in EVENT_FIELDS:
        src = F.col(name) if name in COLS else F.lit(None)
        cols.append(src.cast(dtype).alias(name))
    clock = F.create_map(*[x for b, t in CLOCK.items() for x in (F.lit(b), F.lit(t))])
    assert typed
    return df.select(F.col("batch_id").cast("bigint"), clock[F.col("batch_id")].cast("timestamp").alias("batch_ts"),
                     F.lit(0).alias("partition"), F.col("offset").cast("bigint"), *cols)


def _rows(df, ndigits=3):
    out = []
    for r in df.collect():
        out.append(tuple(round(float(v), ndigits) if isinstance(v, float) or type(v).__name__ == "Decimal" else v
                         for v in r))
    return out


def test_carrier_performance_per_batch(events):
    got = _rows(summaries.carrier_performance(events).drop("updated_at").orderBy("batch_id", F.desc("carrier_name")))
    assert got == [(0, "Standard Class", 3, 5.0, 66.667, 2), (0, "First Class", 1, 1.0, 0.0, 0),
                   (1, "Standard Class", 1, 4.0, 0.0, 0), (1, "First Class", 1, 2.0, 0.0, 0)]


def test_carrier_rollup_plain_and_weighted(events):
    plain = _rows(reports.carrier_rollup(summaries.carrier_performance(events)))
    assert plain == [("Standard Class", 4, 4.5, 33.333, 2), ("First Class", 2, 1.5, 0.0, 0)]
    weighted = _rows(reports.carrier_rollup_weighted(events))
    assert weighted == [("Standard Class", 4, 4.75, 50.0, 2), ("First Class", 2, 1.5, 0.0, 0)]


def test_top_categories_plain_and_weighted(events):
    plain = _rows(reports.top_categories(summaries.category_analytics(events)))
    assert plain == [("Shoes", 3, 200.0, 1.25, 55.0), ("Bags", 3, 120.0, 3.0, 15.0)]
    weighted = _rows(reports.top_categories_weighted(events))
    assert weighted == [("Shoes", 3, 200.0, 1.333, 50.0), ("Bags", 3, 120.0, 2.667, 16.667)]


def test_shipment_stats_and_latest(events):
    stats = summaries.shipment_stats(events)
    got = _rows(stats.drop("timestamp").orderBy("batch_id"))
    assert got == [(0, 4, 1, 3, 2, 4.0, 25.0), (1, 2, 1, 1, 0, 3.0, 50.0)]
    latest = reports.latest_stats(stats).collect()[0]
    assert (latest["total_shipments"], latest["delivered"], latest["on_time_delivery_rate"]) == (2, 1, 50.0)
    assert latest["timestamp"] == CLOCK[1]


def test_latest_stats_of_nothing_is_zeros(events):
    row = reports.latest_stats(summaries.shipment_stats(events.limit(0))).collect()
    assert [tuple(r) for r in row] == [(0, 0, 0, 0, 0.0, 0.0, None)]


def test_alerts_and_detail(events):
    alerts = records.delayed_shipments(events).orderBy("offset").collect()
    assert [(r["offset"], r["delay_days"], r["days_over_schedule"]) for r in alerts] == [(0, 6, 2), (1, 6, 2)]
    archive = records.shipment_archive(events)
    assert reports.shipment_detail(archive, "100").count() == 2
    assert reports.shipment_detail(archive, reports.first_shipment_id(archive)).count() == 2


def test_scorecard_threshold_and_shares(events, spark):
    rollup = spark.createDataFrame([("A", 10, 1.04, 80.0, 8), ("B", 5, 2.05, 80.01, 4), ("C", 1, None, None, 0)],
                                   "carrier_name string, total_shipments long, avg_delivery_days double, "
                                   "on_time_rate double, delayed_shipments long")
    got = {r["carrier_name"]: (r["status"], r["avg_delivery_days"]) for r in reports.carrier_scorecard(rollup).collect()}
    assert got == {"A": ("warning", 1.0), "B": ("good", 2.1), "C": ("warning", None)}
    shares = reports.kpi_shares(reports.latest_stats(summaries.shipment_stats(events))).collect()[0]
    assert (shares["delivered_pct"], shares["delayed_pct"]) == (50.0, 0.0)


def test_top_categories_ties_break_on_name(spark):
    rows = [(0, f"c{i:02d}", 1, Decimal("10.00"), 1.0, Decimal("1.00")) for i in range(25)]
    table = spark.createDataFrame(rows, "batch_id long, category_name string, total_shipments long, "
                                        "total_sales decimal(18,2), avg_quantity double, avg_price decimal(18,2)")
    names = [r["category_name"] for r in reports.top_categories(table).collect()]
    assert names == [f"c{i:02d}" for i in range(20)]

"""Streams and backfills lose nothing and leave nothing behind when they run in parts or again."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from parcelflow.operators import analytics, reports
from parcelflow.operators.batching import assign_batches
from parcelflow.operators.decode import decode_events, with_quarantine_reason
from parcelflow.plans.backfill import run_backfill
from parcelflow.schemas import ENVELOPE_SCHEMA, TABLE_SCHEMAS
from parcelflow.sources.stores import read_stored

NOW = {"availableNow": True}
LOG = ("batch_id long, topic string, partition int, start_offset long, end_offset long, "
       "planned_at timestamp, committed_at timestamp")


def messages(spark, offsets, hours_ago=0, late=1):
    """Made-up shipment messages at the given offsets."""
    at = dt.datetime(2025, 3, 5, 12) - dt.timedelta(hours=hours_ago)
    event = {"shipping_mode": "First Class", "customer_fname": "Ann", "late_delivery_risk": late, "days_for_shipping_real": 3,
             "days_for_shipment_scheduled": 2}
    rows = [(None, json.dumps(event | {"shipment_id": str(o)}).encode(), "shipments", 0, o, at, 0) for o in offsets]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def batch_log(spark, *ranges):
    at = dt.datetime(2025, 3, 5, 13)
    return spark.createDataFrame([(b, "shipments", 0, a, z, at, at) for b, a, z in ranges], LOG)


def test_a_second_backfill_leaves_no_old_rows(spark, workdir):
    root = f"{workdir}/out"
    run_backfill(spark, messages(spark, range(10)), batch_log(spark, (0, 0, 5), (1, 5, 10)), root)

    def files(batch):
        return {r[0] for r in spark.read.schema(TABLE_SCHEMAS["shipments"]).parquet(f"{root}/shipments").where(F.col("batch_id") == batch).select("_metadata.file_path").collect()}
    untouched = files(0)
    report = run_backfill(spark, messages(spark, range(10), late=0), batch_log(spark, (1, 5, 10)), root)
    assert {r["batch_id"] for r in report.collect()} == {1}
    alerts = {r["batch_id"]: r["count"] for r in read_stored(spark, root, "delayed_shipments").groupBy("batch_id").count().collect()}
    assert alerts == {0: 5}
    assert files(0) == untouched


def test_copies_are_treated_alike_by_both_joins(spark):
    twice = messages(spark, [1, 2, 3]).unionByName(messages(spark, [2]))
    log = batch_log(spark, (0, 0, 5))
    sizes = [assign_batches(twice, log, broadcast_limit=limit).count() for limit in (1_000_000, 0)]
    assert sizes == [4, 4]


def test_only_one_well_formed_object_is_an_event(spark):
    good = '{"shipment_id":"1","sales":"Infinity","order_item_quantity":"3 pcs"}'
    bad = ['{"shipment_id":"1"} trailing', '{"shipment_id":"1"}{"shipment_id":"2"}', '{"shipment_id":"1"},{"shipment_id":"2"}', "{'shipment_id':'1'}", "", '{"shipment_id":"']
    rows = [(None, v.encode(), "shipments", 0, i, None, 0) for i, v in enumerate([good, *bad])]
    got = with_quarantine_reason(decode_events(spark.createDataFrame(rows, ENVELOPE_SCHEMA))).orderBy("offset").collect()
    assert (got[0]["shipment_id"], got[0]["sales"], got[0]["reason"]) == ("1", None, None)
    assert [(r["shipment_id"], r["reason"]) for r in got[1:]] == [(None, "not_json")] * len(bad)


def test_mean_prices_are_not_cut(spark):
    stored = spark.createDataFrame([(b, "Toys", 1, 1.0, 1.0, p) for b, p in enumerate((1.0, 1.0, 2.0))],
                                   "batch_id long, category_name string, total_shipments long, total_sales double, avg_quantity double, price double")
    stored = stored.withColumn("avg_price", F.col("price").cast("decimal(12,2)")).withColumn("total_sales", F.col("total_sales").cast("decimal(20,2)"))
    assert reports.top_categories(stored).first()["avg_price"] == pytest.approx(4 / 3, abs=1e-12)


def test_lost_messages_are_counted_per_logged_range(spark):
    log = batch_log(spark, (0, 0, 5), (1, 5, 10), (2, 10, 12), (3, 12, 12), (4, 12, 14))
    found = messages(spark, [0, 1, 2, 3, 4, 6, 7, 7, 9, 12])
    got = analytics.lost_messages(found, log).orderBy("batch_id")
    assert [tuple(r)[3:] for r in got.collect()] == [(5, 5, 0, None), (5, 3, 2, 5), (2, 0, 2, 10), (0, 0, 0, None), (2, 1, 1, 13)]

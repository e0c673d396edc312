"""Streams give the batch answers, survive replays and keep bounded state."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from parcelflow.operators import decode, summaries
from parcelflow.operators.batching import assign_batches
from parcelflow.plans import tables as jobs
from parcelflow.plans.backfill import run_backfill
from parcelflow.schemas import ENVELOPE_SCHEMA
from parcelflow.sources.stores import read_stored
from parcelflow.sources.tables import read_batch_log, read_messages
from tests.compare import rows_equal

NOW = {"availableNow": True}
COMPARED = ["shipment_stats", "carrier_performance", "category_analytics", "city_stats", "route_analytics",
            "hourly_shipments", "shipping_mode_stats", "delayed_shipments", "carrier_aggregations",
            "category_aggregations", "shipments", "raw_events", "quarantine"]


def _stage_by_batch(spark, data_dir, folder):
    labelled = assign_batches(read_messages(spark, data_dir), read_batch_log(spark, data_dir))
    ids = sorted(r[0] for r in labelled.select("batch_id").distinct().collect())
    for i, b in enumerate(ids):
        (labelled.where(F.col("batch_id") == b).select(*ENVELOPE_SCHEMA.fieldNames())
         .coalesce(1).write.parquet(f"{folder}/seg-{i:04d}"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _made_up_message(offset, event_time):
    # Invented event: only the fields this test needs.
    body = {"shipment_id": str(offset), "timestamp": event_time.strftime("%Y-%m-%dT%H:%M:%S")}
    return (None, json.dumps(body).encode(), "shipments", 0, offset, event_time, 0)


def test_backfill_tables_equal_the_single_table_jobs(spark, sf0001, workdir):
    run_backfill(spark, read_messages(spark, sf0001), read_batch_log(spark, sf0001), workdir)
    for name, build in summaries.LEVEL_ONE.items():
        # Unrounded double sums may differ in the last bits with the order of addition.
        ok, why = rows_equal([tuple(r) for r in read_stored(spark, workdir, name).collect()],
                             [tuple(r) for r in build(jobs.batched_events(spark, sf0001)).collect()])
        assert ok, (name, why)

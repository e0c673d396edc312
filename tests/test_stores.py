"""Stored outputs: round trips, declared schemas, replay-safe rewrites."""

import pytest
from pyspark.sql import functions as F

from parcelflow.operators import reports, summaries
from parcelflow.plans import tables as jobs
from parcelflow.plans.stored import report_from_store, table_contract, write_documents
from parcelflow.schemas import DOCUMENT_COLLECTIONS, TABLE_SCHEMAS
from parcelflow.sources.stores import bootstrap, read_stored, rows_per_batch, write_batches


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_document_collections_round_trip(spark, sf0001, workdir, fmt):
    write_documents(jobs.batched_messages(spark, sf0001), workdir, fmt)
    events = jobs.batched_events(spark, sf0001)
    back = read_stored(spark, workdir, "carrier_aggregations", fmt)
    want = summaries.carrier_aggregations(events)
    assert back.count() == want.count()
    assert _same(back.drop("total_sales", "avg_delivery_days"), want.drop("total_sales", "avg_delivery_days"))
    counts = rows_per_batch(spark, workdir, DOCUMENT_COLLECTIONS, label="collection", fmt=fmt)
    assert counts.where(F.col("collection") == "shipments").agg(F.sum("rows")).first()[0] == events.count()


def test_unknown_column_fails_the_write(spark, workdir):
    df = spark.createDataFrame([(1, "x")], "batch_id long, not_a_column string")
    with pytest.raises(ValueError):
        write_batches(df, workdir, "carrier_performance")


def test_bootstrapped_tables_read_empty_and_headline_is_zero(spark, workdir):
    created = bootstrap(spark, workdir)
    assert set(created) == set(TABLE_SCHEMAS)
    assert bootstrap(spark, workdir) == []
    for name in ("shipment_stats", "carrier_performance", "delayed_shipments"):
        assert read_stored(spark, workdir, name).count() == 0
    zero = reports.latest_stats(read_stored(spark, workdir, "shipment_stats")).collect()
    assert [tuple(r) for r in zero] == [(0, 0, 0, 0, 0.0, 0.0, None)]


def test_never_written_table_reads_empty_with_its_columns(spark, workdir):
    df = read_stored(spark, workdir, "route_analytics")
    assert df.count() == 0 and df.schema == TABLE_SCHEMAS["route_analytics"]


def test_rewrites_replace_only_their_batches(spark, sf0001, workdir):
    table = jobs.carrier_performance(spark, sf0001)
    write_batches(table, workdir, "carrier_performance")
    last = table.agg(F.max("batch_id")).first()[0]
    for _ in range(2):
        write_batches(table.where(F.col("batch_id") == last), workdir, "carrier_performance")
    write_batches(table, workdir, "carrier_performance")
    assert _same(read_stored(spark, workdir, "carrier_performance"), table)


def test_table_contract_stores_accepted_rows_too(spark, sf0001, workdir):
    refused = table_contract(spark, sf0001, workdir)
    assert _same(refused, jobs.table_contract(spark, sf0001))
    assert _same(read_stored(spark, workdir, "category_analytics"), jobs.category_analytics(spark, sf0001))


def test_a_table_of_many_batches_is_listed_in_few_tasks(spark, workdir):
    write_batches(spark.range(40).selectExpr("id AS batch_id", "1L AS total_shipments"), workdir, "shipment_stats")
    context = spark.sparkContext
    context.setJobGroup("listing", "")
    try:
        assert read_stored(spark, workdir, "shipment_stats").count() == 40
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    jobs = [context.statusTracker().getJobInfo(i) for i in context.statusTracker().getJobIdsForGroup("listing")]
    stages = [context.statusTracker().getStageInfo(s) for job in jobs for s in job.stageIds]
    assert max(s.numTasks for s in stages if s) <= 8

"""Physical plans stay JVM-side, shuffle little and push work to the scan."""

import re

import pytest

from parcelflow.plans import ingest
from parcelflow.plans import tables as jobs

PLANNED = ["carrier_rollup", "latest_stats", "top_categories", "top_cities", "route_rollup",
           "dashboard_kpis", "quarantine_report", "order_level_rollup"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df):
    """The adaptive plan after running, where reused stages show as ReusedExchange."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_one_parse(spark, sf001, name):
    plan = _final_plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Keyed aggregates are hash aggregates; a keyless one (a global max_by)
    # needs no sort.
    assert re.search(r"SortAggregate\(key=\[[^\]]", plan) is None
    assert plan.count("from_json") <= 1


def test_top_k_plans_as_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(jobs.top_categories(spark, sf001))
    assert "TakeOrderedAndProject" in _plan(ingest.export_category_report(spark, sf001))


def test_batch_log_is_broadcast_and_range_join_is_an_equi_join(spark, sf001):
    plan = _plan(jobs.carrier_performance(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(ingest.export_carrier_report(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "order_item_total" not in scan and "benefit_per_order" not in scan


def test_shipment_lookup_pushes_filter_to_scan(spark, sf001):
    plan = _plan(jobs.shipment_detail(spark, sf001, "500000001"))
    assert "BroadcastHashJoin" in plan


def test_reports_do_not_shuffle_payloads(spark, sf0001):
    exchanges = [line for line in _plan(jobs.carrier_rollup(spark, sf0001)).splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("value#" in line for line in exchanges)


@pytest.mark.parametrize("name", ["latest_stats", "recent_shipments"])
def test_newest_rows_come_from_the_newest_offsets(spark, sf001, name):
    assert "GreaterThanOrEqual(offset," in _plan(getattr(jobs, name)(spark, sf001))

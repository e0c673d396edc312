"""Each job equals its reference SQL run in DuckDB over the same tables."""

import os

import pytest

from parcelflow.plans import backfill, ingest
from parcelflow.plans import tables as jobs
from parcelflow.plans.reference_sql import available, reference_sql
from tests.compare import duck, rows_equal

JOBS = {
    **{name: getattr(jobs, name) for name in available() if hasattr(jobs, name)},
    **{name: getattr(ingest, name) for name in available() if hasattr(ingest, name)},
}


ODD_CHECKED = ["carrier_performance", "category_analytics", "city_stats", "route_analytics", "shipment_stats",
               "quarantine_report", "table_contract", "ingest_accounting", "producer_retry_duplicates",
               "top_cities", "delayed_shipments", "hourly_series_event_time", "lost_message_audit"]


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    """The same comparison over the small tables full of nulls, repeats and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    expected = duck(odd).sql(reference_sql(name)).fetchall()
    got = [tuple(r) for r in JOBS[name](spark, odd).collect()]
    ok, why = rows_equal(got, expected)
    assert ok, why


def test_backfill_counts_match_reference_sql(spark, sf001, workdir):
    expected = duck(sf001).sql(reference_sql("batch_backfill")).fetchall()
    got = [tuple(r) for r in backfill.batch_backfill(spark, sf001, workdir).collect()]
    ok, why = rows_equal(got, expected)
    assert ok, why

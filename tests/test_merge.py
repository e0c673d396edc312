"""The payload merge keeps each distinct payload once, from its first copy."""

import pyarrow.parquet as pq

from parcelflow.operators import decode
from parcelflow.plans.dedup_merge import merge_events, merged_table
from parcelflow.sources.tables import read_messages


def test_merge_keeps_first_copy_and_is_idempotent(spark, sf001, workdir):
    events = decode.events(read_messages(spark, sf001))
    merge_events(spark, events, workdir, buckets=4)
    once = {(r["partition"], r["offset"]) for r in merged_table(spark, workdir).collect()}
    merge_events(spark, events, workdir, buckets=4)
    twice = merged_table(spark, workdir)
    assert {(r["partition"], r["offset"]) for r in twice.collect()} == once
    # Brute force: the first copy of every usable payload.
    usable = {(r["partition"], r["offset"]) for r in events.select("partition", "offset").collect()}
    first = {}
    for r in pq.read_table(f"{sf001}/shipment_messages.parquet").to_pylist():
        if (r["partition"], r["offset"]) not in usable:
            continue
        rank = (r["timestamp"], r["partition"], r["offset"])
        if r["value"] not in first or rank < first[r["value"]]:
            first[r["value"]] = rank
    assert once == {(p, o) for _, p, o in first.values()}


def test_merging_known_events_writes_nothing(spark, sf001, workdir):
    events = decode.events(read_messages(spark, sf001))
    merge_events(spark, events.where("offset % 2 = 0"), workdir, buckets=4)
    merge_events(spark, events, workdir, buckets=4)
    files = set(spark.read.parquet(f"{workdir}/data").inputFiles())
    merge_events(spark, events, workdir, buckets=4)
    assert set(spark.read.parquet(f"{workdir}/data").inputFiles()) == files
    merge_events(spark, events, f"{workdir}/at-once", buckets=4)
    places = lambda root: sorted((r["partition"], r["offset"]) for r in merged_table(spark, root).collect())
    assert places(workdir) == places(f"{workdir}/at-once")

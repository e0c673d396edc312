"""Batch assignment: the bucketed range join, broadcast or shuffled, matches a plain scan of the log."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from parcelflow.operators.batching import assign_batches
from parcelflow.sources.tables import read_batch_log, read_messages


def _python_assignment(data_dir):
    log = pq.read_table(f"{data_dir}/stream_batches.parquet").to_pylist()
    out = set()
    for m in pq.read_table(f"{data_dir}/shipment_messages.parquet").to_pylist():
        for b in log:
            if (b["topic"], b["partition"]) == (m["topic"], m["partition"]) \
                    and b["start_offset"] <= m["offset"] < b["end_offset"]:
                out.add((m["partition"], m["offset"], b["batch_id"]))
    return out


def test_broadcast_and_shuffled_joins_agree_with_a_scan(spark, sf001):
    want = _python_assignment(sf001)
    messages, log = read_messages(spark, sf001), read_batch_log(spark, sf001)
    for limit, width in ((1_000_000, 4096), (0, 4096), (0, 7), (1_000_000, 1)):
        got = assign_batches(messages, log, width=width, broadcast_limit=limit)
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert ("BroadcastHashJoin" in plan) == (limit > 0)
        assert ("SortMergeJoin" in plan) == (limit == 0)
        rows = {(r["partition"], r["offset"], r["batch_id"])
                for r in got.select("partition", "offset", "batch_id").collect()}
        assert rows == want, (limit, width)


def test_left_join_keeps_unbatched_messages(spark, sf001):
    messages, log = read_messages(spark, sf001), read_batch_log(spark, sf001)
    labelled = assign_batches(messages, log, how="left")
    assert labelled.count() == messages.count()
    assert labelled.where(F.col("batch_id").isNull()).count() > 0

"""Decoding and quarantine rules, against hand-made messages and a plain-Python decoder."""

import json
import math
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from parcelflow.operators import decode
from parcelflow.schemas import ENVELOPE_SCHEMA, EVENT_FIELDS

# Made-up message payloads for the test, each with its expected reason.
CASES = [
    (b'{"shipment_id": "1", "sales": 2.5, "order_item_quantity": 3}', None),
    (b'{"shipment_id": "2", "sales": NaN}', None),
    (b'{"order_item_quantity": "3 pcs", "shipping_mode": "First Class"}', None),
    (b'{"shipment_id": "\\u00e9t\\u00e9", "carrier_note": "x"}', None),
    (b'{"shipment_id": "3", "order_id": "3", "ord', "not_json"),
    (b"nope", "not_json"),
    (b"", "not_json"),
    (b"null", "not_object"),
    (b'[{"shipment_id": "4"}]', "not_object"),
    (b"{}", "no_fields"),
    (b'{"carrier_note": "only unknown keys"}', "no_fields"),
    (b'{"sales": NaN}', "no_fields"),
    (None, "null_value"),
]


def _frame(spark, values):
    rows = [(None, v, "shipments", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA).withColumn("timestamp", F.current_timestamp())


def test_reasons_of_made_up_messages(spark):
    decoded = decode.with_quarantine_reason(decode.decode_events(_frame(spark, [v for v, _ in CASES])))
    got = {r["offset"]: r["reason"] for r in decoded.collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(CASES)}


def test_typing_rules(spark):
    rows = {r["offset"]: r for r in decode.decode_events(_frame(spark, [v for v, _ in CASES])).collect()}
    assert rows[0]["sales"] == 2.5 and rows[0]["order_item_quantity"] == 3
    assert rows[1]["sales"] is None and rows[1]["shipment_id"] == "2"
    assert rows[2]["order_item_quantity"] is None and rows[2]["shipping_mode"] == "First Class"
    assert rows[3]["shipment_id"] == "été"
    assert all(rows[4][n] is None for n, _ in EVENT_FIELDS)


def test_copies_count_once(spark):
    df = _frame(spark, [b'{"shipment_id": "1"}'] * 3).withColumn("offset", F.lit(7).cast("long"))
    assert decode.events(df).count() == 1


def _python_decode(value):
    """Independent decoder: the event fields that survive typing, or a reason."""
    if value is None:
        return "null_value", {}
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return "not_json", {}
    if not isinstance(obj, dict):
        return "not_object", {}
    fields = {}
    for name, dtype in EVENT_FIELDS:
        v = obj.get(name)
        kind = dtype.simpleString()
        if kind == "int":
            v = v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None
        elif kind == "double":
            v = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
            v = None if v is not None and math.isnan(v) else v
        else:
            v = v if isinstance(v, str) else (None if v is None else json.dumps(v))
        if v is not None:
            fields[name] = v
    return (None, fields) if fields else ("no_fields", {})


def test_whole_table_matches_plain_python(spark, sf001):
    table = pq.read_table(f"{sf001}/shipment_messages.parquet").to_pylist()
    unique = {(r["topic"], r["partition"], r["offset"]): r for r in table}
    expected = Counter(_python_decode(r["value"])[0] for r in unique.values())
    messages = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{sf001}/shipment_messages.parquet")
    reasons = {r["reason"]: r["messages"] for r in decode.quarantine_report(messages).collect()}
    assert reasons == {k: v for k, v in expected.items() if k is not None}
    assert decode.events(messages).count() == expected[None]
    got = {(r["partition"], r["offset"]): r for r in decode.events(messages).collect()}
    for (topic, part, off), row in unique.items():
        reason, fields = _python_decode(row["value"])
        if reason is None:
            spark_row = got[(part, off)]
            for name, _ in EVENT_FIELDS:
                assert spark_row[name] == fields.get(name), (part, off, name)


def test_a_hot_group_of_copies_collapses_before_the_shuffle(spark):
    # Made-up topic: one message copied into most rows, plus distinct ones.
    hot = [(None, b'{"shipment_id": "hot"}', "shipments", 0, 1, None, 0)] * 3000
    cold = [(None, b'{"shipment_id": "c"}', "shipments", 0, 100 + i, None, 0) for i in range(100)]
    df = spark.createDataFrame(hot + cold, ENVELOPE_SCHEMA).repartition(8)
    events = decode.events(df)
    assert events.count() == 101
    plan = events._jdf.queryExecution().executedPlan().toString()
    exchange_at = plan.index("Exchange hashpartitioning")
    assert "HashAggregate" in plan[exchange_at:], "copies must be combined before the shuffle"

"""Field audit and spelling variants on messages made up for the tests."""

import datetime as dt
import json
import os
from collections import Counter

import pytest

from parcelflow.operators import analytics, audits
from parcelflow.plans import tables as jobs
from parcelflow.schemas import EVENT_FIELD_NAMES
from tests.compare import duck


def test_field_audit_sees_unknown_mistyped_and_repeated_names(spark):
    # Invented messages: each departs from the event schema in its own way.
    values = ['{"sales": NaN, "sales": 2, "Sales": "1", "\\u0065xtra": {"a": 1, "a": [2]}}', ' {"sales": null, "extra": true, " extra": []}\n',
              '{"sales": "12"}', '{"sales": 1} {"sales": 2}', '{"sales": 1},{"sales": 2}', "[1]", "null", "", "{'sales': 1}", '{"sales": 1', None]
    at = dt.datetime(2025, 3, 3)
    rows = [(v.encode() if v is not None else None, at + dt.timedelta(hours=i)) for i, v in enumerate(values)]
    got = {r["field_name"]: tuple(r)[1:] for r in audits.event_fields(spark.createDataFrame(rows, "value binary, timestamp timestamp")).collect()}
    assert set(got) == {*EVENT_FIELD_NAMES, "Sales", "extra", " extra"}
    assert got["sales"] == (True, 3, 1, 1, 1, 0, at)
    assert got["extra"] == (False, 2, 0, 0, 0, 2, at) and got[" extra"][:6] == (False, 1, 0, 0, 0, 1)
    assert got["order_id"] == (True, 0, 0, 0, 0, 0, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_field_audit_equals_a_plain_count(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip("no such tables next to the scale folders")
    count, kinds = Counter(), {type(None): "null_values", str: "text_values", int: "number_values", float: "number_values"}
    for (value,) in duck(data_dir).sql("SELECT value FROM (SELECT DISTINCT topic, partition, \"offset\", value FROM shipment_messages)").fetchall():
        try:
            event = json.loads(value or b"")
        except ValueError:
            continue
        if isinstance(event, dict):
            count.update((name, kinds.get(type(v), "other_values")) for name, v in event.items())
    rows = jobs.event_field_audit(spark, data_dir).collect()
    assert {(r["field_name"], k): r[k] for r in rows for k in {*kinds.values(), "other_values"} if r[k]} == count


def test_variants_share_the_most_frequent_spelling(spark):
    sent = ["Los Angeles"] * 3 + ["los angeles "] * 3 + ["LOS  ANGELES", "Los-Angeles", "É", "é", "", " ", None]
    got = audits.name_variants(spark.createDataFrame([(v,) for v in sent], "order_city string"), ("order_city",)).collect()
    canonical = {r["value"]: r["canonical_value"] for r in got}
    assert canonical == {"Los Angeles": "Los Angeles", "los angeles ": "Los Angeles", "LOS  ANGELES": "Los Angeles",
                         "Los-Angeles": "Los-Angeles", "É": "É", "é": "É", "": "", " ": ""}


def test_a_huge_order_has_no_more_pairs_than_categories_allow(spark):
    items = spark.range(20_000).selectExpr("'hot' AS order_id", "concat('c', id % 30) AS category_name")
    got = analytics.categories_ordered_together(items.unionByName(spark.createDataFrame([("2", "c1"), ("2", "c2"), ("3", "c1")], "order_id string, category_name string")))
    pair = got.where("category_a = 'c1' AND category_b = 'c2'").first()
    assert got.count() == 30 * 29 // 2 and tuple(pair)[2:5] == (2, 3, 2) and pair["lift"] == pytest.approx(1.0)

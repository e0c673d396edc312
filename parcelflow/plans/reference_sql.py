"""Reference SQL (DuckDB dialect) stating what several jobs compute.

The ``sql/`` folder holds one file per job, named for what it computes.
Queries over events start from the shared ``batched_events`` definition,
which re-states the event decoding rules independently of Spark's JSON
reader: a field keeps its JSON value only when the JSON type fits the
field's type.  The test suite runs each file in DuckDB over the same
tables and compares the result with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

from parcelflow.schemas import EVENT_FIELDS

SQL_DIR = Path(__file__).with_name("sql")
_INT_RANGE = "BETWEEN -2147483648 AND 2147483647"


def _field_sql(name: str, dtype) -> str:
    path = f"'$.{name}'"
    kind = dtype.simpleString()
    if kind == "int":
        return (f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT') "
                f"AND TRY_CAST(j->>{path} AS HUGEINT) {_INT_RANGE} "
                f"THEN CAST(j->>{path} AS INTEGER) END AS {name}")
    if kind == "double":
        return (f"CASE WHEN json_type(j, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
                f"THEN CAST(j->>{path} AS DOUBLE) END AS {name}")
    return f"CASE WHEN json_type(j, {path}) <> 'NULL' THEN j->>{path} END AS {name}"


_UNBATCHED = """batched AS (
    SELECT m.*, CAST(NULL AS BIGINT) AS batch_id, CAST(NULL AS TIMESTAMP) AS batch_ts FROM messages m
),"""


def events_cte(batched: bool = True) -> str:
    """The event CTEs; ``batched=False`` keeps every distinct message of the topic."""
    text = (SQL_DIR / "batched_events.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    if not batched:
        start = body.index("batched AS (")
        end = body.index("texts AS (")
        body = body[:start] + _UNBATCHED + "\n" + body[end:]
    fields = ",\n".join("        " + _field_sql(n, t) for n, t in EVENT_FIELDS)
    any_field = " OR ".join(f"{n} IS NOT NULL" for n, _ in EVENT_FIELDS)
    return body.replace("{fields}", fields).replace("{any_field}", any_field)


def reference_sql(name: str) -> str:
    """The complete DuckDB query for job ``name``."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    if "{batched_events}" in text:
        text = text.replace("{batched_events}", events_cte())
    if "{topic_events}" in text:
        text = text.replace("{topic_events}", events_cte(batched=False))
    return text


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "batched_events")

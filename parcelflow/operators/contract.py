"""Column rules of the relational output tables.

Each table refuses rows whose key is null or whose text is longer than its
column allows.  Refused rows are never silently dropped: they are listed in
a quarantine with the table name and the reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.events import is_late
from parcelflow.schemas import TABLE_KEY_RULES


def refusal_reason(table: str) -> Column:
    """'null_key', 'too_long' or null (accepted) for an event row."""
    rules = TABLE_KEY_RULES[table]
    null_key = [F.col(c).isNull() for c, _, required in rules if required]
    too_long = [F.coalesce(F.length(F.col(c)) > F.lit(limit), F.lit(False)) for c, limit, _ in rules]
    expr = F.when(reduce(lambda a, b: a | b, null_key), F.lit("null_key")) if null_key else None
    long_any = reduce(lambda a, b: a | b, too_long)
    expr = expr.when(long_any, F.lit("too_long")) if expr is not None else F.when(long_any, F.lit("too_long"))
    return expr


def applies_to(table: str) -> Column:
    """Which events a table considers at all (alerts only see late items)."""
    return is_late() if table == "delayed_shipments" else F.lit(True)


def accepted_for(events: DataFrame, table: str) -> DataFrame:
    """Events the table accepts under its column rules."""
    return events.where(applies_to(table) & refusal_reason(table).isNull())


def refused_rows(events: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """One row per refused (table_name, partition, offset) with its reason.

    A single pass over the events produces every table's refusals: the
    reasons are computed side by side and unpivoted with ``stack``.
    """
    tables = tables or list(TABLE_KEY_RULES)
    reasons = [F.when(applies_to(t), refusal_reason(t)).alias(f"_r_{t}") for t in tables]
    keep = [c for c in ("batch_id",) if c in events.columns]
    wide = events.select("partition", "offset", *keep, *reasons)
    stack = "stack({n}, {args}) as (table_name, reason)".format(
        n=len(tables), args=", ".join(f"'{t}', `_r_{t}`" for t in tables))
    return (wide.select("partition", "offset", *keep, F.expr(stack))
            .where(F.col("reason").isNotNull())
            .select("table_name", "partition", "offset", "reason", *keep))

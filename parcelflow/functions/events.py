"""Expressions over shipment events: decoding, event time and predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from parcelflow.schemas import (DOUBLE_EVENT_FIELDS, EVENT_FIELD_NAMES, EVENT_SCHEMA,
                                ON_TIME_STATUS)

# ISO-8601 local date-time, fraction optional, as the producer clock writes it.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def parsed_event(value_text: Column) -> Column:
    """Parse a JSON text against the fixed 27-field event schema: an array of one event, or of none.

    The text is read as the only element of an array, so text after the
    object, several objects and single-quoted names make it invalid.  A field that
    does not fit its type is null while the other fields survive; unknown
    keys are ignored.
    """
    elements = F.from_json(F.concat(F.lit("["), value_text, F.lit("]")), ArrayType(EVENT_SCHEMA), {"allowSingleQuotes": "false"})
    return F.flatten(F.filter(F.array(elements), lambda found: F.size(found) == 1))


def event_column_sql() -> list[str]:
    """The 27 typed event columns as SQL, numbers that are not finite as null (for ``selectExpr``)."""
    out = []
    for name in EVENT_FIELD_NAMES:
        if name in DOUBLE_EVENT_FIELDS:
            out.append(f"CASE WHEN abs(`{name}`) < double('Infinity') THEN `{name}` END AS `{name}`")
        else:
            out.append(f"`{name}`")
    return out


def has_any_event_field(prefix: str | None = None) -> Column:
    """True when at least one of the 27 event columns is non-null."""
    names = [f"{prefix}.`{n}`" if prefix else f"`{n}`" for n in EVENT_FIELD_NAMES]
    return F.expr(" OR ".join(f"{n} IS NOT NULL" for n in names))


def event_time(ts_text: Column) -> Column:
    """The producer clock as a UTC timestamp, null when absent or unreadable."""
    return F.when(ts_text.rlike(EVENT_TIME_PATTERN),
                  F.try_to_timestamp(ts_text, F.lit(EVENT_TIME_FORMAT)))


def is_on_time(status: Column | None = None) -> Column:
    """Delivery status equals 'Shipping on time' exactly; false for null."""
    status = F.col("delivery_status") if status is None else status
    return F.coalesce(status == F.lit(ON_TIME_STATUS), F.lit(False))


def is_late(risk: Column | None = None) -> Column:
    """Late-delivery flag equals 1; false for null."""
    risk = F.col("late_delivery_risk") if risk is None else risk
    return F.coalesce(risk == F.lit(1), F.lit(False))


def count_where(cond: Column) -> Column:
    """Number of rows where the condition holds (a long, 0 for none)."""
    return F.count(F.when(cond, F.lit(1)))

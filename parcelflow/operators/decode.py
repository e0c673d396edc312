"""From landed messages to typed shipment events.

``distinct_messages`` removes exact copies of a message (same topic,
partition and offset).  ``decode_events`` parses the JSON value against the
fixed event schema and keeps the envelope.  ``events`` keeps the messages
that are usable events, and ``quarantine_reason`` says why the others are
not.  ``batched_events`` is the input of every per-batch summary: usable
events labelled with the batch that consumed them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.events import event_column_sql, has_any_event_field, parsed_event
from parcelflow.operators.batching import assign_batches

_OBJECT_START = r"^\s*\{"
ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def remove_copies(rows: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) of rows whose copies are identical.

    A plain ``distinct`` is a hash aggregate with a map-side partial
    aggregate: copies collapse inside every map task before the shuffle, so
    even one message copied into a third of all rows reaches the reducer as
    at most one row per map task.  (A first()-per-key de-duplication of the
    binary payload would plan a sort of every message instead.)
    """
    return rows.distinct()


def distinct_messages(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (topic, partition, offset)."""
    return remove_copies(messages.select(*ENVELOPE_COLUMNS, *(extra or [])))


def decode_events(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Envelope columns renamed as archived, followed by the 27 event fields.

    Values that are null, empty, not JSON or not an object give 27 null
    fields.  ``keep`` names extra input columns carried through (batch ids).

    The JSON value is parsed exactly once per message.  The parsed struct
    is unpacked by ``inline_outer`` from its one-element array: a ``Generate``
    node, which predicates on its output cannot be pushed beneath.
    Without it the optimizer pushes filters on event fields below the
    de-duplication and rewrites the single parse into one pruned parse per
    referenced field, i.e. thirty parses of every message.
    """
    keep = keep or []
    base = messages.select(
        F.col("key").cast("string").alias("kafka_key"),
        F.col("value").cast("string").alias("raw_value"),
        "topic", "partition", "offset",
        F.col("timestamp").alias("kafka_timestamp"),
        *keep,
    )
    # A valid JSON value that is not an object (an array, a scalar, null)
    # must not yield fields.
    event = F.when(F.col("raw_value").rlike(_OBJECT_START), parsed_event(F.col("raw_value")))
    unpacked = base.select("*", F.inline_outer(event))
    return unpacked.selectExpr(
        "kafka_key", "raw_value", "topic", "`partition`", "`offset`", "kafka_timestamp",
        *[f"`{k}`" for k in keep], *event_column_sql())


def usable(decoded: DataFrame) -> DataFrame:
    """Decoded messages that carry at least one typed event field."""
    return decoded.where(has_any_event_field())


def events(messages: DataFrame) -> DataFrame:
    """Usable events of all distinct messages, batched or not."""
    return usable(decode_events(distinct_messages(messages)))


def batched_events(messages: DataFrame, batch_log: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Usable events of logged batches, with ``batch_id`` and ``batch_ts``.

    Batches are assigned before copies are removed, so messages the stream
    never consumed are dropped before any shuffle.  With ``fields`` the
    messages are parsed first, and only those event fields and the message's
    position are shuffled to remove copies; without, the whole payload is.
    """
    if fields is None:
        return usable(batched_messages(messages, batch_log))
    labelled = assign_batches(messages.select(*ENVELOPE_COLUMNS), batch_log)
    events = usable(decode_events(labelled, keep=["batch_id", "batch_ts"]))
    return remove_copies(events.select("topic", "partition", "offset", "batch_id", "batch_ts", *fields))


def batched_messages(messages: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Distinct messages of logged batches, usable or not, decoded."""
    labelled = assign_batches(messages.select(*ENVELOPE_COLUMNS), batch_log, keep_bucket=True)
    return decode_events(remove_copies(labelled).drop("bucket"), keep=["batch_id", "batch_ts"])


# JSON literals NaN and Infinity are accepted by the event parser; they are
# neutralised before the strict validity test so they do not make an
# otherwise well-formed value count as broken JSON.
_NON_FINITE = r"([:\[,]\s*)-?(NaN|Infinity)(?=\s*[,}\]])"


def quarantine_reason(decoded_value: F.Column | None = None) -> F.Column:
    """Why a decoded message is not an event, or null when it is one.

    ``null_value``: no value; ``not_json``: empty or malformed (truncated
    included); ``not_object``: valid JSON that is not an object;
    ``no_fields``: an object none of whose 27 fields survives typing.
    """
    raw = F.col("raw_value") if decoded_value is None else decoded_value
    # As the only element of an array, like the event parser reads it.
    elements = F.try_parse_json(F.concat(F.lit("["), F.regexp_replace(raw, _NON_FINITE, "$1null"), F.lit("]")))
    valid = F.coalesce(F.size(F.try_variant_get(elements, "$", "array<variant>")) == 1, F.lit(False))
    is_object = raw.rlike(_OBJECT_START)
    return (F.when(raw.isNull(), F.lit("null_value"))
            .when(has_any_event_field(), F.lit(None))
            .when(~valid, F.lit("not_json"))
            .when(~is_object, F.lit("not_object"))
            .otherwise(F.lit("no_fields")))


def with_quarantine_reason(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("reason", quarantine_reason())


def quarantined(decoded: DataFrame) -> DataFrame:
    """Messages that cannot be used as events, with their reason."""
    return with_quarantine_reason(decoded).where(F.col("reason").isNotNull())


def quarantine_report(messages: DataFrame) -> DataFrame:
    """Count of unusable distinct messages per reason."""
    return (quarantined(decode_events(distinct_messages(messages)))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("messages")))


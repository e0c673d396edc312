"""Where incoming events depart from what the tables and reports expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.events import count_where
from parcelflow.schemas import EVENT_FIELD_NAMES

# Text fields that reports group by.
NAME_FIELDS = ("shipping_mode", "category_name", "customer_city", "customer_state", "customer_country", "order_city", "delivery_status")


def _kind(value: Column) -> Column:
    """null, text, number or other, for a JSON value."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "VOID", "null").when(kind == "STRING", "text")
            .when(kind.rlike("^(BIGINT|DOUBLE|DECIMAL)"), "number").otherwise("other"))


def event_fields(messages: DataFrame) -> DataFrame:
    """Every top-level field name in the messages with the kinds of its values, and each declared field.

    The objects are read without a schema, so unknown and mistyped fields
    show.  Messages that are not one whole JSON object are left out.  A name
    that an object repeats counts once.
    """
    objects = F.from_json(F.concat(F.lit("["), F.col("value").cast("string"), F.lit("]")), "array<map<string,variant>>", {"allowSingleQuotes": "false"})
    # Unpacked by a generator, so that each message is parsed once.
    found = (messages.where(F.col("value").cast("string").rlike(r"^\s*\{")).select("timestamp", F.explode(F.filter(F.array(objects), lambda o: F.size(o) == 1)).alias("o"))
             .select("timestamp", F.col("o")[0].alias("fields"))
             .select("timestamp", F.explode(F.transform(F.array_distinct(F.map_keys("fields")), lambda name: F.struct(
                 name.alias("field_name"), _kind(F.element_at("fields", name)).alias("kind")))).alias("f"))
             .select("timestamp", "f.field_name", "f.kind"))
    declared = messages.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, EVENT_FIELD_NAMES))).alias("field_name"))
    rows = found.unionByName(declared, allowMissingColumns=True)
    kinds = [count_where(F.col("kind") == kind).alias(f"{kind}_values") for kind in ("null", "text", "number", "other")]
    return (rows.groupBy("field_name").agg(F.count("kind").alias("messages"), *kinds, F.min("timestamp").alias("first_seen"))
            .select("field_name", F.col("field_name").isin(EVENT_FIELD_NAMES).alias("in_schema"), "messages",
                    "null_values", "text_values", "number_values", "other_values", "first_seen"))


def name_variants(events: DataFrame, fields: tuple[str, ...] = NAME_FIELDS) -> DataFrame:
    """Each distinct value of the named fields with the spelling that stands for it.

    Values are variants of each other when only case and white space tell
    them apart; the most frequent one stands for all, of several the first in
    code-point order.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])).alias("p")
    counted = events.select(pairs).select("p.*").where("value is not null").groupBy("field", "value").agg(F.count("*").alias("events"))
    plain = F.lower(F.trim(F.regexp_replace("value", r"\p{IsWhite_Space}+", " ")))
    counted = counted.withColumn("plain", plain)
    best = counted.groupBy("field", "plain").agg(F.min(F.struct(-F.col("events"), "value"))["value"].alias("canonical_value"))
    return counted.join(best, ["field", "plain"]).select("field", "value", "events", "canonical_value")

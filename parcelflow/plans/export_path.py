"""The whole path of an export: rows to topic, topic to both stores, and an account of every order."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.events import count_where, is_late
from parcelflow.functions.numbers import exact_total
from parcelflow.operators.decode import decode_events
from parcelflow.plans.ingest import run_publish
from parcelflow.plans.outputs import Target
from parcelflow.schemas import DOCUMENT_COLLECTIONS, RELATIONAL_TABLES
from parcelflow.session import new_work_dir
from parcelflow.sources.stores import read_stored
from parcelflow.sources.tables import read_order_items
from parcelflow.sources.topic import read_envelopes, read_topic_stream
from parcelflow.streaming.fanout import run_to_end, start_fanout


def publish_once(spark: SparkSession, order_items: DataFrame, topic: str, root: str) -> None:
    """Publish the accepted rows to a topic folder, unless an earlier run of this job has.

    The rejected rows and the counts are kept under ``root``.  A folder
    with another number of messages was cut off or serves another
    export; it is left as it is, and ValueError tells so.
    """
    try:
        found, accepted = read_envelopes(spark, topic).count(), spark.read.parquet(f"{root}/accounting").first()["accepted_rows"]
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        run_publish(spark, order_items, topic, root)
        return
    if found != accepted:
        raise ValueError(f"{topic} holds {found} messages, but {accepted} rows were to be published; choose another folder")


def order_account(source: DataFrame, rejects: DataFrame, published: DataFrame, archive: DataFrame) -> DataFrame:
    """What became of each order's items: one row per order_id, counted at every step of the path.

    An order that shows up at a later step only has a row too, so nothing
    escapes the comparison.  All counts come from one shuffle.
    """
    steps = {"source_items": source, "rejected_items": rejects, "published_items": published, "archived_items": archive}
    rows = None
    for step, table in steps.items():
        own = table.select("order_id", F.lit(step).alias("step"), *(["late_delivery_risk", "sales"] if step == "archived_items" else []))
        rows = own if rows is None else rows.unionByName(own, allowMissingColumns=True)
    return (rows.groupBy("order_id")
            .agg(*[count_where(F.col("step") == step).alias(step) for step in steps], count_where(is_late()).alias("late_items"),
                 exact_total(F.col("sales")).alias("total_sales")))


def run_export(spark: SparkSession, order_items: DataFrame, root: str, documents: Target | None = None, relational: Target | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish an export, stream the topic into a document store and a relational one, and return the account of its orders.

    By default both stores are folders below ``root``, the documents as compressed JSON.  Running the job again
    goes on where it stopped: nothing is published twice, the stream resumes
    from its checkpoint, and a batch written again replaces itself.
    """
    documents = documents or Target("json", f"{root}/documents", {"compression": "gzip"}, tables=tuple(DOCUMENT_COLLECTIONS))
    relational = relational or Target("parquet", f"{root}/relational", tables=tuple(RELATIONAL_TABLES))
    publish_once(spark, order_items, f"{root}/topic", f"{root}/published")
    stream = read_topic_stream(spark, f"{root}/topic", max_files_per_trigger=max_files_per_trigger)
    run_to_end(start_fanout(spark, stream, f"{root}/tables", f"{root}/checkpoint", trigger={"availableNow": True}, targets=[documents, relational]))
    return order_account(order_items, spark.read.parquet(f"{root}/published/rejects"), decode_events(read_envelopes(spark, f"{root}/topic")),
                         read_stored(spark, documents.root, "shipments", documents.format, documents.options))


def export_to_stores(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The path of a data folder's export, from its rows to both stores."""
    return run_export(spark, read_order_items(spark, data_dir), root or new_work_dir(spark, "export"))

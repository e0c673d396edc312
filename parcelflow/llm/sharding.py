"""Vector bin packing of documents into a fixed number of shards."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.common import saved

#: What is balanced jointly.
MEASURES = ("bytes", "tokens", "rows")


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null and blank texts have none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")), F.lit(0)).cast("long")


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item; ``sizes`` has one row per item and one column per measure.

    Capacities are equal shares of each total.  The largest items go first,
    each to the shard whose residual capacity has the highest dot product
    with the item, all measures scaled by their capacity.  An item that
    would overfill a shard's first measure (bytes) goes there only if it
    overfills all shards, and then to the one with most bytes left.
    """
    capacity = np.maximum(sizes.sum(0) / shards, 1e-9)
    scaled = sizes / capacity
    residual = np.ones((shards, sizes.shape[1]))
    chosen = np.zeros(len(sizes), dtype=np.int64)
    for i in np.lexsort((np.arange(len(sizes)), -scaled[:, 0])):
        fits = residual[:, 0] >= scaled[i, 0]
        score = np.where(fits, residual @ scaled[i], -np.inf) if fits.any() else residual[:, 0]
        chosen[i] = int(np.argmax(score))
        residual[chosen[i]] -= scaled[i]
    return chosen


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                    parcels: int = 4096) -> DataFrame:
    """Deal every row to a shard so that bytes, tokens and rows are balanced together.

    Returns doc_id, size (UTF-8 bytes + 1), tokens, text_crc32, shard and slot
    (0, 1, ... without gaps in each shard).  Rows of equal text form a group
    that stays together, unless it would take more than half of a shard's
    bytes, tokens or rows: such a group is spread, since it may outweigh a
    shard.  Small groups are gathered into ``parcels`` parcels by their text's
    hash; a group that exceeds a parcel's share has parcels of its own, which are placed as
    one item.  The driver places these few items, however many documents
    there are.  A null text has size 1 and no
    tokens; null and repeated ids are kept like any other row.  An empty
    table gives no rows.
    """
    text = F.col(text_col)
    rows = saved(docs.select(
        F.col(id_col).alias("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        word_count(text).alias("tokens"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text, text.isNull()).alias("text_key")), "shard-rows")
    total = rows.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(m) for m, c in zip(MEASURES, ("size", "tokens", F.lit(1))))).first()

    # At most ``parcels`` groups per measure can exceed a parcel's share: a proven bound for the driver and the broadcast.
    share = F.greatest(*(F.col(m) * (parcels / max(1, total[m])) for m in MEASURES))
    heavy = (rows.groupBy("text_key").agg(F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
             .where((share > 1) & (F.col("rows") > 1)).select("text_key", F.ceil(share).cast("int").alias("parts")).orderBy("text_key").toPandas())
    parts = heavy["parts"].to_numpy(dtype=np.int64)
    first = parcels + np.cumsum(parts) - parts
    spark = docs.sparkSession
    own = spark.createDataFrame(list(zip(heavy["text_key"].tolist(), first.tolist(), parts.tolist())), "text_key long, first_parcel int, parts int")
    parcelled = rows.join(F.broadcast(own), "text_key", "left").withColumn("parcel", F.when(
        F.col("parts").isNotNull(), F.col("first_parcel") + F.pmod(F.xxhash64("doc_id", F.lit("part")), F.col("parts")))
        .otherwise(F.pmod(F.xxhash64("text_key"), F.lit(parcels))).cast("int")).drop("first_parcel", "parts")
    # The item of each parcel: its group's first parcel if the group stays together, else the parcel itself.
    item = np.arange(parcels + parts.sum())
    together = np.repeat(parts * 2 * shards <= parcels, parts)
    item[parcels:] = np.where(together, np.repeat(first, parts), item[parcels:])

    totals = (parcelled.groupBy("parcel")
              .agg(F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
              .orderBy("parcel").toPandas())
    items = totals.groupby(item[totals["parcel"].to_numpy(dtype=np.int64)])[list(MEASURES)]
    totals["shard"] = place(items.sum().to_numpy(dtype=float), shards)[items.ngroup()] if len(totals) else []
    totals["first_slot"] = totals.groupby("shard")["rows"].cumsum() - totals["rows"]
    plan = spark.createDataFrame(
        [tuple(map(int, r)) for r in totals[["parcel", "shard", "first_slot"]].to_numpy()], "parcel int, shard int, first_slot long")
    order = Window.partitionBy("parcel").orderBy("text_key", "doc_id", "size")
    return (parcelled.withColumn("place", F.row_number().over(order) - 1).join(F.broadcast(plan), "parcel")
            .select("doc_id", "size", "tokens", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).cast("long").alias("slot")))

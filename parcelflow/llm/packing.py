"""Best-fit packing of documents into fixed token windows, under conflict constraints."""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.common import saved
from parcelflow.llm.sharding import word_count


def best_fit(lengths, sources, clusters, window: int) -> list[int]:
    """The bin of each item: the tightest open bin that holds neither its source nor its cluster.

    Open bins are kept ordered by the room they have left.  The search begins
    at the first bin with enough room and goes on to its successors until
    one's bitmaps have no bit of the item's source or duplicate cluster; if
    none has, the item opens a bin.
    """
    bit = {}
    source_bits = [1 << bit.setdefault(s, len(bit)) for s in sources]
    bit = {}
    cluster_bits = [1 << bit.setdefault(c, len(bit)) for c in clusters]
    open_bins: list[tuple[int, int]] = []
    held: list[list[int]] = []
    chosen = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        need, source, cluster = lengths[i], source_bits[i], cluster_bits[i]
        at = bisect_left(open_bins, (need, -1))
        while at < len(open_bins) and (held[open_bins[at][1]][0] & source or held[open_bins[at][1]][1] & cluster):
            at += 1
        if at < len(open_bins):
            room, number = open_bins.pop(at)
            held[number][0] |= source
            held[number][1] |= cluster
        else:
            room, number = window, len(held)
            held.append([source, cluster])
        chosen[i] = number
        if room > need:
            insort(open_bins, (room - need, number))
    return chosen


def pack_documents(docs: DataFrame, window: int = 2048, block_tokens: int = 2_000_000, block_rows: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Place every token of every document in a window of ``window`` tokens (words).

    Returns one row per placed part: doc_id, part, first_token and n_tokens (the span of
    the document), bin_id, position in the bin and bin_tokens.  No window holds two
    documents of one source or two copies of one text.  Documents longer than
    a window are cut: their full windows stand alone and the rest is packed.
    A document without words takes no room and has one row with a null bin.  Rows with a null source count
    as sources of their own (no conflict); repeated rows are packed like any
    copies.  Documents are dealt by hash into blocks of bounded size, each
    packed by one task, so a source with a third of all rows is spread evenly.
    """
    text = F.col(text_col)
    rows = saved(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.xxhash64(text).alias("cluster"), word_count(text).alias("tokens"))
        .withColumn("row", F.monotonically_increasing_id()), "packing-rows")
    n = rows.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.col("tokens") % window), F.lit(0)).alias("tokens")).first()
    blocks = max(1, -(-n["rows"] // block_rows), -(-n["tokens"] // block_tokens))

    whole = F.floor(F.col("tokens") / window).cast("int")
    full = (rows.where(F.col("tokens") >= window).withColumn("part", F.explode(F.sequence(F.lit(0), whole - 1)))
            .select("doc_id", "part", (F.col("part").cast("long") * window).alias("first_token"), F.lit(window).cast("long").alias("n_tokens"),
                    F.concat_ws("-", "row", "part").alias("bin_id"), F.lit(0).alias("position"), F.lit(window).cast("long").alias("bin_tokens")))
    none = rows.where(F.col("tokens") == 0).select(
        "doc_id", F.lit(0).alias("part"), F.lit(0).cast("long").alias("first_token"), F.lit(0).cast("long").alias("n_tokens"),
        F.lit(None).cast("string").alias("bin_id"), F.lit(None).cast("int").alias("position"), F.lit(None).cast("long").alias("bin_tokens"))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["rest", "row"], ascending=[False, True], ignore_index=True)
        sources = [s if isinstance(s, str) else r for s, r in zip(block["source"], block["row"].tolist())]
        bins = best_fit(block["rest"].tolist(), sources, block["cluster"].tolist(), window)
        block["bin"] = bins
        block["position"] = block.groupby("bin").cumcount()
        block["bin_tokens"] = block.groupby("bin")["rest"].transform("sum")
        block["bin_id"] = block.groupby("bin")["row"].transform("first")
        return pd.DataFrame({"row": block["row"], "bin_row": block["bin_id"], "position": block["position"].astype("int32"),
                             "bin_tokens": block["bin_tokens"], "doc_id": block["doc_id"].astype("Int64"), "part": block["part"],
                             "first_token": block["first_token"], "rest": block["rest"]})

    rest = (rows.withColumn("rest", F.col("tokens") % window).where(F.col("rest") > 0)
            .select("doc_id", "source", "cluster", "row", "rest", whole.alias("part"), (F.col("tokens") - F.col("rest")).alias("first_token"),
                    F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block")))
    packed = (rest.groupBy("block").applyInPandas(
        pack, "row long, bin_row long, position int, bin_tokens long, doc_id long, part int, first_token long, rest long")
        .select("doc_id", "part", "first_token", F.col("rest").alias("n_tokens"),
                F.concat_ws("-", "bin_row", F.lit("rest")).alias("bin_id"), "position", "bin_tokens"))
    return full.unionByName(packed).unionByName(none)

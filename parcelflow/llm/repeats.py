"""Removal of long byte strings that occur more than once, by suffix sorting."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.common import binary_parts, hint_small, row_key, saved, slices
from parcelflow.llm.suffix_sort import falls, repeated_starts

_GRAM = 128
_BYTE = np.random.default_rng(20240301).integers(0, 2 ** 64, 256, dtype=np.uint64)
_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW = np.uint64(0xFFFFFFFF)
_ANCHOR = pa.struct([("print", pa.int64()), ("at", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 128 bytes from each position on."""
    h, factor, width = _BYTE[data], _MULTIPLIER, 1
    while width < _GRAM:
        h = h[:-width] * np.uint64(factor) + h[width:]
        factor, width = factor * factor % 2 ** 64, 2 * width
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    return h


def anchors(data: np.ndarray, bounds: np.ndarray, length: int):
    """For runs of start positions, the smallest gram hash that all their ``length``-byte strings hold.

    Returns arrays: text number, hash, its position, first and last start
    (positions within the text).  Equal strings have the same smallest hash at the same
    place, so strings need comparing only with those of an equal hash.
    """
    grams = length - _GRAM + 1
    out = []
    for first, last in slices(bounds):
        base = bounds[first]
        part = data[base:bounds[last]]
        if len(part) < length:
            continue
        h = gram_hashes(part)
        low = (h & ~_LOW) | (_LOW - np.arange(len(h), dtype=np.uint64))
        width = 1
        while 2 * width <= grams:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if width < grams:
            low = np.minimum(low[:width - grams], low[grams - width:])
        at = (_LOW - (low & _LOW)).astype(np.int64)
        texts = np.flatnonzero(np.diff(bounds[first:last + 1]) >= length)
        begins, ends = bounds[first + texts] - base, bounds[first + texts + 1] - base - length
        fresh = np.r_[True, at[1:] != at[:-1]]
        fresh[begins] = True
        starts = np.flatnonzero(fresh)
        owner = np.searchsorted(begins, starts, side="right") - 1
        valid = (owner >= 0) & (starts <= ends[np.maximum(owner, 0)])
        starts, owner = starts[valid], owner[valid]
        stops = np.minimum(np.r_[starts[1:], len(at)] - 1, ends[owner])
        out.append((texts[owner] + first, h[at[starts]].view(np.int64), at[starts] - begins[owner], starts - begins[owner], stops - begins[owner]))
    return [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 5


def _lists(rows: int, owner: np.ndarray, values: pa.Array) -> pa.Array:
    """Values sorted by owner, as one list per row."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), values)


def _anchor_udf(length: int):
    def find(texts: pa.Array) -> pa.Array:
        data, bounds = binary_parts(texts)
        owner, *columns = anchors(data, bounds, length)
        return _lists(len(texts), owner, pa.StructArray.from_arrays(list(map(pa.array, columns)), fields=list(_ANCHOR)))
    return F.arrow_udf(find, "array<struct<print:long,at:long,first:long,last:long>>")


def _context_udf(length: int):
    """The bytes around each given anchor: all strings of its starts, and what the suffix sort needs beyond."""
    kind = pa.struct([("print", pa.int64()), ("shift", pa.int64()), ("starts", pa.int64()), ("bytes", pa.binary()), ("firsts", pa.list_(pa.int64()))])

    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, runs in zip(texts.to_pylist(), found.to_pylist()):
            here: dict = {}
            if runs:
                text = text.encode()
                falling = falls(np.frombuffer(text, np.uint8), length)
            for run in runs or ():
                stop = run["last"]
                while stop + length < len(text) and falling[stop]:
                    stop += 1
                key = (run["print"], run["at"] - run["first"], run["last"] - run["first"] + 1, text[run["first"]:stop + length])
                here.setdefault(key, []).append(run["first"])
            out.append([{"print": p, "shift": s, "starts": n, "bytes": b, "firsts": f} for (p, s, n, b), f in here.items()])
        return pa.array(out, pa.list_(kind))
    return F.arrow_udf(cut, "array<struct<print:long,shift:long,starts:long,bytes:binary,firsts:array<long>>>")


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False]))
    return edges[::2], edges[1::2] - 1


def repeated_spans(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                   block_bytes: int = 6_000_000) -> DataFrame:
    """Byte spans that ``length``-byte strings cover which also start elsewhere: row_key and ``spans`` (first, end).

    1. Each string is assigned the smallest hash of 128 bytes in it.  Equal
       strings agree on it, so strings whose hash occurs once are unique.
    2. For the others the bytes around the hash are gathered, equal
       surroundings as one row with a count.
    3. Blocks of these are suffix-sorted in two stages, and neighbours that
       share ``length`` bytes are repeats.  A hash with more surroundings than a
       block takes is spread over several; strings that are unique within
       their block are then compared by a 128-bit hash with all strings of
       the other blocks, those that are repeated there too.
    """
    keyed = docs.select(row_key(F.col(id_col), F.col(text_col)).alias("row_key"), F.col(text_col).alias("text"))
    found = saved(keyed.select("row_key", F.explode(_anchor_udf(length)("text")).alias("a")).select("row_key", "a.*"), "anchors")
    prints = saved(found.groupBy("print").count().where("count > 1").select("print"), "repeated-anchors")
    wanted = saved(found.join(hint_small(prints, 500_000), "print", "left_semi")
                   .groupBy("row_key").agg(F.collect_set(F.struct("print", "at", "first", "last")).alias("found")), "wanted-anchors")
    contexts = saved(keyed.join(hint_small(wanted, 300_000, F.size("found")), "row_key")
                     .select("row_key", F.explode(_context_udf(length)("text", "found")).alias("c")).select("row_key", "c.*")
                     .withColumn("context", F.xxhash64("shift", "starts", "bytes")), "contexts")

    distinct = contexts.groupBy("print", "context", "starts", "bytes").agg(F.sum(F.size("firsts")).alias("copies"))
    distinct = saved(distinct, "distinct-contexts")
    total = distinct.agg(F.coalesce(F.sum(F.length("bytes")), F.lit(0)).alias("n")).first()["n"]
    blocks = max(1, -(-total // (block_bytes // 2)))
    # A hash that alone outweighs a block is spread; there are at most 2 x blocks of them.
    heavy = (distinct.groupBy("print").agg(F.sum(F.length("bytes")).alias("n")).where(F.col("n") > block_bytes)
             .select("print", F.ceil(F.col("n") / block_bytes).alias("parts")))
    dealt = (distinct.join(F.broadcast(heavy), "print", "left")
             .withColumn("block", F.pmod(F.xxhash64("print", F.when(F.col("parts").isNotNull(), F.pmod("context", F.col("parts"))).otherwise(F.lit(0))),
                                         F.lit(blocks)))
             .select("block", "print", "context", "starts", "bytes", "copies", F.col("parts").isNotNull().alias("spread")))

    def sort_block(block: pd.DataFrame) -> pd.DataFrame:
        import xxhash
        flags = repeated_starts(block["bytes"].tolist(), block["starts"].tolist(), length)
        out, known = [], set()
        for hit, row in zip(flags, block.itertuples(index=False)):
            hit = hit | (row.copies > 1)
            unsure = np.flatnonzero(~hit) if row.spread else ()
            first, last = _runs(hit)
            # Other blocks may hold a single copy of a string that is repeated here, so each such string is sent once.
            fresh = {xxhash.xxh3_128_digest(row.bytes[i:i + length]) for i in np.flatnonzero(hit)} - known if row.spread else set()
            known |= fresh
            out.append((row.print, row.context, first, last, [xxhash.xxh3_128_digest(row.bytes[i:i + length]) for i in unsure], list(unsure), list(fresh)))
        return pd.DataFrame(out, columns=["print", "context", "first_hit", "last_hit", "digests", "unsure", "repeated"])

    sorted_blocks = saved(dealt.groupBy("block").applyInPandas(
        sort_block, "print long, context long, first_hit array<long>, last_hit array<long>, digests array<binary>, unsure array<long>, repeated array<binary>"), "sorted-contexts")
    hits = sorted_blocks.select("print", "context", F.arrays_zip("first_hit", "last_hit").alias("hits"))
    if not heavy.isEmpty():
        open_starts = (sorted_blocks.select("print", "context", F.explode(F.arrays_zip("digests", "unsure")).alias("u"))
                       .select("print", "context", F.col("u.digests").alias("digest"), F.col("u.unsure").alias("at")))
        digests = open_starts.select("digest").unionByName(sorted_blocks.select(F.explode("repeated").alias("digest")))
        again = digests.groupBy("digest").count().where("count > 1").select("digest")
        hits = hits.unionByName(open_starts.join(again, "digest", "left_semi").select(
            "print", "context", F.array(F.struct(F.col("at").alias("first_hit"), F.col("at").alias("last_hit"))).alias("hits")))
    hits = hits.where(F.size("hits") > 0)
    spans = F.flatten(F.transform("firsts", lambda f: F.transform("hits", lambda h: F.struct(
        (f + h["first_hit"]).alias("first"), (f + h["last_hit"] + length).alias("end")))))
    return (contexts.select("row_key", "print", "context", "firsts").join(hits, ["print", "context"])
            .select("row_key", spans.alias("spans")).groupBy("row_key").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def _cutter():
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, some in zip(texts.to_pylist(), spans.to_pylist()):
            text = (text or "").encode()
            merged: list[list[int]] = []
            for first, end in sorted((s["first"], s["end"]) for s in some or ()):
                if merged and first <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([first, end])
            edges = [0, *(x for m in merged for x in m), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append({"kept": kept, "removed": [{"first": a, "end": b} for a, b in merged]})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("removed", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))]))
    return F.arrow_udf(cut, "struct<kept:binary,removed:array<struct<first:long,end:long>>>")


def without_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_bytes, ``removed`` (maximal byte spans, first and end) and ``kept``, the other bytes joined.

    A byte goes if a string of ``length`` bytes over it also starts anywhere
    else, in the same text or another; all copies go, the first too.  Texts
    are taken as UTF-8 bytes, so a cut may fall inside a letter.  A null text counts as
    empty; texts shorter than ``length`` stay whole; repeated rows are copies of each other.
    """
    spans = saved(repeated_spans(docs, length, id_col, text_col), "repeated-spans")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), row_key(F.col(id_col), F.col(text_col)).alias("row_key"))
            .join(hint_small(spans, 500_000, F.size("spans")), "row_key", "left"))
    plain = F.struct(text.cast("binary").alias("kept"), F.array().cast("array<struct<first:long,end:long>>").alias("removed"))
    whole = rows.where(F.col("spans").isNull()).withColumn("c", plain)
    cut = rows.where(F.col("spans").isNotNull()).withColumn("c", _cutter()(F.col("text"), F.col("spans")))
    return whole.unionByName(cut).select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), "c.removed", "c.kept")

"""Deletion of repeated runs of lines, found by winnowing line hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.common import binary_parts, hint_small, row_key, saved, slices

_WINDOW_TYPE = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("print_at", pa.int32()), ("print", pa.int64()), ("run", pa.binary())]))


def line_windows(text: str, min_words: int) -> list[dict]:
    """The shortest runs of whole lines that hold ``min_words`` words, each with its fingerprint.

    There is one run from every line on and one up to every line.  Any
    longer run consists of such runs, so two texts that share a run of
    enough words share at least one of these.  A run's fingerprint is its
    smallest line hash, which depends on its lines alone.
    """
    lines = text.split("\n")
    ends = np.cumsum([len(line.split()) for line in lines])
    if ends[-1] < min_words:
        return []
    hashes = np.array([xxhash.xxh3_64_intdigest(line) for line in lines], dtype=np.uint64)
    before = np.r_[0, ends[:-1]]
    last = np.searchsorted(ends, before + min_words)
    first = np.searchsorted(before, ends - min_words, side="right") - 1
    runs = {(i, int(j)) for i, j in enumerate(last) if j < len(lines)} | {(int(i), j) for j, i in enumerate(first) if i >= 0}
    out = []
    for i, j in sorted(runs):
        at = i + int(hashes[i:j + 1].argmin())
        out.append({"first": i, "last": j, "print_at": at, "print": int(hashes[at].astype(np.int64)),
                    "run": xxhash.xxh3_128_digest("\n".join(lines[i:j + 1]))})
    return out


def _windows(texts: pa.Array, min_words: int) -> pa.Array:
    """``line_windows`` of all texts; only those of about 1 MB of text at a time are Python objects."""
    parts = [pa.array([line_windows(t, min_words) if t else [] for t in texts[first:last].to_pylist()], _WINDOW_TYPE) for first, last in slices(binary_parts(texts)[1])]
    return pa.concat_arrays(parts) if parts else pa.array([], _WINDOW_TYPE)


def repeated_runs(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines to delete, per document: row_key and ``spans``, each with first and last line number and where it stands earlier.

    A line goes if it lies in a run of lines with at least ``min_words``
    words that also stands earlier: in a document with a smaller id, or higher up in
    the same one.  ``source_id`` and ``source_first`` name that document and line.

    1. Fingerprints that occur once rule out most runs.
    2. The positions of the others are joined with the first position of the same fingerprint
       in the same shortest run, never with all others, so a passage in a third of all
       documents costs as many rows as it has copies.
    3. Each match is extended both ways, as long as the neighbouring runs match at the
       same distance in the same earlier document.

    Null ids come first.  Repeated rows (same id and text) count as one document.
    """
    windows = F.arrow_udf(lambda texts: _windows(texts, min_words), "array<struct<first:int,last:int,print_at:int,print:long,run:binary>>")
    found = saved(docs.select(F.col(id_col).alias("doc_id"), row_key(F.col(id_col), F.col(text_col)).alias("row_key"), windows(F.col(text_col)).alias("w"))
                  .where(F.size("w") > 0), "line-windows")
    prints = (found.select(F.explode(F.array_distinct(F.transform("w", lambda w: F.struct(w["print"].alias("print"), w["print_at"])))).alias("p"))
              .groupBy(F.col("p.print").alias("print")).count().where("count > 1").select("print"))
    prints = saved(prints, "repeated-lines")
    runs = (found.select("doc_id", "row_key", F.explode("w").alias("w")).select("doc_id", "row_key", "w.first", "w.last", "w.print", "w.run")
            .join(hint_small(prints, 1_000_000), "print", "left_semi").drop("print"))
    runs = saved(runs, "line-runs")
    place = F.struct("doc_id", "row_key", "first")
    earliest = runs.groupBy("run").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    matches = (runs.join(earliest, "run").where(~place.eqNullSafe(F.col("earliest")))
               .select("row_key", "first", "last", F.col("earliest.row_key").alias("source"), F.col("earliest.doc_id").alias("source_id"),
                       (F.col("first") - F.col("earliest.first")).alias("distance")))
    return (extended(matches.repartition("row_key")).groupBy("row_key")
            .agg(F.collect_list(F.struct("first", "last", "source_id", (F.col("first") - F.col("distance")).alias("source_first"))).alias("spans")))


def extended(matches: DataFrame) -> DataFrame:
    """Matches that touch or overlap, at one distance from the same source, as one match."""
    along = Window.partitionBy("row_key", "source", "distance").orderBy("first", "last")
    reached = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") <= reached + 1, 0).otherwise(1)
    return (matches.withColumn("begins", begins).withColumn("match", F.sum("begins").over(along))
            .groupBy("row_key", "source", "source_id", "distance", "match").agg(F.min("first").alias("first"), F.max("last").alias("last")))


def without_repeated_runs(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, the text without its repeated runs, and the number ``lines_removed``.

    Texts that lose nothing stay exactly as they are (null and empty ones
    too); one whose lines all go becomes empty.  A column ``lines_removed``
    of the input is replaced.
    """
    spans = saved(repeated_runs(docs, min_words, id_col, text_col), "line-spans")
    keyed = docs.drop("lines_removed").select(F.struct("*").alias("doc"), row_key(F.col(id_col), F.col(text_col)).alias("row_key"))
    text = F.col("doc")[text_col]
    lines = F.split(text, "\n", -1)
    kept = F.filter(lines, lambda line, i: ~F.exists("spans", lambda s: (s["first"] <= i) & (i <= s["last"])))
    hit = F.col("spans").isNotNull()
    columns = [F.when(hit, F.array_join("kept", "\n")).otherwise(text).alias(c) if c == text_col else F.col("doc")[c].alias(c)
               for c in docs.columns if c != "lines_removed"]
    return (keyed.join(hint_small(spans, 500_000, F.size("spans")), "row_key", "left").withColumn("kept", F.when(hit, kept))
            .select(*columns, F.when(hit, F.size(lines) - F.size("kept")).otherwise(0).alias("lines_removed")))

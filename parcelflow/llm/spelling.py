"""Spelling variants: words that differ by one character, found by sorted rotations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.common import saved

_END = "\0"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 1) -> DataFrame:
    """One row per occurrence of a run of Latin letters: ``doc_id`` and ``word``, A-Z in lower case; null texts have none."""
    words = F.split(F.translate(text_col, _UPPER, _LOWER), r"[^a-zÀ-ÿ]+")
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(words).alias("word")).where(F.length("word") >= min_length)


def rotations(words: DataFrame) -> DataFrame:
    """Every word under the rotations that its neighbours share with it.

    A word is closed by an end mark and rotated.  Without its last character
    a rotation skips one letter of the word, which is the same string for all
    words that have another letter in its place (``skips`` true), and for
    the word that lacks it, as a whole rotation (``skips`` false).  ``rest``
    is that string.  In a run of equal letters each one can be skipped with
    the same result, so only the first (``opens``) meets the shorter word.
    """
    word, size = F.col("word"), F.length("word")

    def turned(i: Column, skip: int) -> Column:
        return F.concat(F.substring(word, i + 1 + skip, size), F.lit(_END), F.substring(word, F.lit(1), i))

    def skipped(i: Column) -> Column:
        opens = (i == 0) | (F.substring(word, i, F.lit(1)) != F.substring(word, i + 1, F.lit(1)))
        return F.struct(turned(i, 1).alias("rest"), F.lit(True).alias("skips"), opens.alias("opens"))

    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(turned(i, 0).alias("rest"), F.lit(False).alias("skips"), F.lit(False).alias("opens")))
    return words.select("word", "n", F.inline(F.concat(F.transform(F.sequence(F.lit(0), size - 1), skipped), whole)))


def neighbours(words: DataFrame) -> DataFrame:
    """Per word with a near word: word, ``n_near`` and ``best``, the near word of largest n as (-n, word).

    The rotations are sorted, and each group of equal ones is scanned once:
    a member learns from the group's counts and its first two entries how many
    neighbours it has there and which is the most frequent.  A group has one
    member per letter of the alphabet at most, and no pair is formed.
    """
    entry = F.struct((-F.col("n")).alias("less"), "word")
    order = Window.partitionBy("rest").orderBy(F.col("skips").desc(), F.col("n").desc(), "word")
    group = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scanned = rotations(words).select(
        "word", "skips", "opens",
        F.count_if("skips").over(group).alias("others"), F.count_if("opens").over(group).alias("longer"),
        F.min(F.when(~F.col("skips"), entry)).over(group).alias("shorter"),
        F.min(F.when(F.col("opens"), entry)).over(group).alias("best_longer"),
        F.row_number().over(order).alias("place"), F.first(entry).over(group).alias("first"),
        F.lead(F.when(F.col("skips"), entry)).over(order).alias("second"))
    shorter = F.when(F.col("opens"), F.col("shorter"))
    replaced = F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("first"))
    near = F.when(F.col("skips"), F.col("others") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0)).otherwise(F.col("longer"))
    best = F.when(F.col("skips"), F.least(replaced, shorter)).otherwise(F.col("best_longer"))
    return (scanned.select("word", near.alias("near"), best.alias("best")).where("near > 0")
            .groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))


def variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5, word_col: str = "word") -> DataFrame:
    """Each frequent word with its usual spelling: word, form, root, n, n_near, form_n.

    ``words`` has a row per occurrence.  Only words of ``min_length``
    characters and ``min_count`` occurrences take part; null is no word.  Two
    are near when one inserted, deleted or replaced character makes them
    equal.  A word's form is its most frequent near word (of several, the first in
    code-point order) if that is at least ``ratio`` times as frequent, else
    null.  Its root is where the chain of forms ends, the word itself
    without one.  Counts rise along a chain, so it has an end.
    """
    if ratio < 2:
        raise ValueError("ratio is 2 at least, or forms could run in a circle")
    counted = saved(words.select(F.col(word_col).alias("word")).where(F.length("word") >= min_length)
                    .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "word-counts")
    found = counted.join(neighbours(counted), "word", "left")
    usual = -F.col("best.less") >= ratio * F.col("n")
    found = saved(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.word")).alias("form"),
                               F.when(usual, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each turn doubles the steps that a root is away
        further = saved(roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left"), "word-roots")
        roots = further.select("word", F.coalesce("next", "root").alias("root"))
        if further.where("next is not null").isEmpty():
            break
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

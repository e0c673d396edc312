"""Phrases whose words stand together far more often than by chance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.common import free_shuffles, saved

WORDS = tuple(f"w{i}" for i in range(1, 6))
# A-Z in lower case, a tab as a space, and what ends a piece as a byte that no UTF-8 text holds.
_BREAK = b"\xff"
_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 10)
_FILTER_BITS = 27
_GROUP_BYTES = 4 << 20


def _word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """For about 4 MB of texts of one language at a time: language, its distinct words, and the texts as word codes.

    -1 stands where a piece ends.  A longer text is a group of its own.
    """
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}

    def coded(lang: str) -> tuple[str, pa.Array, np.ndarray]:
        tokens = _BREAK.join(held.pop(lang)).translate(_BYTES).replace(_BREAK, b" \xff ").split()
        del sizes[lang]
        words = pa.array([*tokens, _BREAK], pa.binary()).dictionary_encode()
        codes, end = words.indices.to_numpy()[:-1], words.indices[-1].as_py()
        return lang, words.dictionary, np.where(codes == end, -1, codes)

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
            raw = text.as_py()
            held.setdefault(lang, []).append(raw)
            sizes[lang] = sizes.get(lang, 0) + len(raw)
            if sum(sizes.values()) >= _GROUP_BYTES:
                yield coded(max(sizes, key=sizes.get))
    for lang in list(held):
        yield coded(lang)


def _pair_hashes(lang: str, words: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word and its successor, and whether both stand in one piece."""
    own = pd.util.hash_array(np.array([lang.encode(), *words.to_pylist()], dtype=object), categorize=False)
    h = own[1:][codes]
    mixed = (h[:-1] * np.uint64(0x9E3779B97F4A7C15) + own[0]) ^ (h[1:] >> np.uint64(7))
    return mixed * np.uint64(0xBF58476D1CE4E5B9) + h[1:], (codes[:-1] >= 0) & (codes[1:] >= 0)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words, codes in _word_codes(batches):
        hashes, inside = _pair_hashes(lang, words, codes)
        pair, n = np.unique(hashes[inside], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), pa.array(n.astype(np.int32))], ["pair", "n"])


def frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """A bitmap of 2^27 bits (16 MB, whatever the corpus) in which the hashes of all pairs with ``min_count`` occurrences are set."""
    pairs = texts.mapInArrow(_pairs, "pair long, n int").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    bit = F.shiftrightunsigned("pair", 64 - _FILTER_BITS)
    # bitmap_bucket_number counts from 1 and puts a multiple of 32,768 into the bucket before.
    parts = saved(pairs.select((bit + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")), "frequent-pairs")
    free_shuffles(texts.sparkSession)
    bitmap = np.zeros((2 ** _FILTER_BITS // 2 ** 15, 2 ** 12), np.uint8)
    for row in parts.toLocalIterator():
        bitmap[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)


def longest_windows(texts: DataFrame, pairs: np.ndarray) -> DataFrame:
    """How often each longest window occurs: lang, w1 to w5 and n.

    A window starts at every word and has its next four words in the lead
    columns.  It ends early, padded with empty strings, where its piece ends
    or two words follow each other that ``pairs`` does not hold, since no
    frequent phrase goes on there.
    """
    shared = texts.sparkSession.sparkContext.broadcast(pairs)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes in _word_codes(batches):
            hashes, linked = _pair_hashes(lang, words, codes)
            bit = hashes >> np.uint64(64 - _FILTER_BITS)
            linked &= (shared.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            # Each window length in turn: a window's node is its start's node and one more word.
            at = np.flatnonzero(codes >= 0)
            node, columns = codes[at].astype(np.int64), [np.arange(len(words), dtype=np.int64)]
            for k in range(len(WORDS)):
                more = np.zeros(len(at), bool)
                if k + 1 < len(WORDS):
                    inside = at + k < len(linked)
                    more[inside] = linked[at[inside] + k]
                n = np.bincount(node[~more], minlength=len(columns[0]))
                ended = np.flatnonzero(n)
                texts_of = [words.take(pa.array(c[ended])).cast(pa.string()) for c in columns]
                pad = pa.array([""] * len(ended), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(ended), pa.string()), *texts_of, *[pad] * (len(WORDS) - k - 1), pa.array(n[ended])], ["lang", *WORDS, "n"])
                at = at[more]
                if not len(at):
                    break
                longer, node = np.unique(node[more] * len(words) + codes[at + k + 1], return_inverse=True)
                columns = [*[c[longer // len(words)] for c in columns], longer % len(words)]

    schema = "lang string, " + ", ".join(f"{w} string" for w in WORDS) + ", n long"
    return texts.mapInArrow(windows, schema).groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, min_count: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Occurrences of all phrases of 1 to 5 words that have ``min_count`` of them: lang, words (an array), n.

    The empty phrase stands for all words of the language.  Only the longest
    windows are counted; the counts of their beginnings are sums over them.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text <> ''")
    windows = saved(longest_windows(texts, frequent_pairs(texts, min_count)), "word-windows")
    free_shuffles(docs.sparkSession)
    sums = windows.rollup("lang", *WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("summed"))
    length = len(WORDS) - F.bit_count("summed")
    last = F.coalesce(*[F.col(w) for w in reversed(WORDS)], F.lit("-"))
    # A padded beginning repeats a shorter one.
    return (sums.where((F.col("summed") < 2 ** len(WORDS)) & (last != "") & ((F.col("n") >= min_count) | (length == 0)))
            .select("lang", F.slice(F.array(*WORDS), 1, length).alias("words"), "n"))


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The best phrases of 2 to 5 words per language: lang, rank, phrase, a, l, r, n, score.

    A-Z are lower-cased, and no phrase goes beyond a punctuation mark or line
    end.  With ``a`` occurrences among the ``n`` words of its language (null:
    ``und``), a phrase scores 1000 * a * n / (l * r), rounded down, where
    ``l`` and ``r`` count the two parts of the cut that gives the lowest
    score (of equal ones the first).  A phrase goes if it stands inside a
    longer one that is as frequent.  Ties are ranked by ``a``, then phrase.
    """
    counts = saved(phrase_counts(docs, min_count, text_col, lang_col), "phrase-counts")
    total = counts.where(F.size("words") == 0).select("lang", F.col("n").alias("total"))
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("n", "a")

    parts = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.size("words") - k + 1), lambda i: F.slice("words", i, k)))))
    inside = phrases.where(F.size("words") > 2).select("lang", parts.alias("words"), "a").groupBy("lang", "words").agg(F.max("a").alias("longer"))
    kept = phrases.join(inside, ["lang", "words"], "left").where("longer is null or longer < a").drop("longer")

    cuts = kept.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    side = lambda name: counts.select("lang", F.col("words").alias(f"{name}_words"), F.col("n").alias(name))
    cuts = (cuts.select("*", F.slice("words", 1, F.col("k")).alias("l_words"), F.slice("words", F.col("k") + 1, F.size("words")).alias("r_words"))
            .join(side("l"), ["lang", "l_words"]).join(side("r"), ["lang", "r_words"]).join(total, "lang"))
    wide = lambda c: F.col(c).cast("decimal(18,0)")
    cuts = cuts.withColumn("over", F.lit(1000).cast("decimal(4,0)") * (wide("a") * wide("total")).cast("decimal(34,0)")).withColumn("under", wide("l") * wide("r"))
    best = (cuts.withColumn("score", F.expr("over div under")).groupBy("lang", "words", "a", F.col("total").alias("n"))
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    scored = best.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")

    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    # First the best of each of many parts, so that no task sorts all phrases of a language.
    ahead = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64))).withColumn("rank", rank("lang", "part")).where(F.col("rank") <= top)
    return ahead.withColumn("rank", rank("lang").cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

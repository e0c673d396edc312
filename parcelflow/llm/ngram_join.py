"""Jaccard join of documents by word shingles, filtered under several token orders."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.common import free_shuffles, hint_small, row_key, saved
from parcelflow.llm.components import connected_components
from parcelflow.llm.shingles import shingle_sets

#: Linked when 100 * intersection >= 75 * union.
PERCENT = 75
#: Heads hold 48 bits of each token: fewer bytes to shuffle, and a collision only makes a set look more promising.
HEAD_BITS = 48
#: Sets of a key that are all compared with each other; in larger keys, sizes and components choose the partners first.
ALL_PAIRS_UP_TO = 64


def common_at_least(n):
    """How many tokens of their heads two linked sets share, the smaller one having ``n`` tokens."""
    return n // 8 + 1


def head_length(n):
    """Length of a set's head: its first tokens in hash order.

    Of two linked sets, each holds at most a quarter of its tokens alone, so
    heads that are longer by ``common_at_least`` share that many tokens.
    """
    return np.minimum(n, n // 4 + common_at_least(n))


def _heads(texts: pa.Array) -> pa.Array:
    values, bounds = shingle_sets(texts)
    sizes = np.diff(bounds)
    heads = head_length(sizes)
    inside = np.arange(len(values)) - np.repeat(bounds[:-1], sizes) < np.repeat(heads, sizes)
    raw = memoryview(values).cast("B") if len(values) else b""
    keys = np.array([xxhash.xxh3_64_intdigest(raw[8 * a:8 * b], seed=b - a) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], dtype=np.uint64)
    head = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(heads)], pa.int32()), pa.array((values[inside] >> np.uint64(64 - HEAD_BITS)).view(np.int64)))
    return pa.StructArray.from_arrays([pa.array(sizes), pa.array(keys.view(np.int64)), head], ["n", "set_id", "head"])


def _tokens(texts: pa.Array) -> pa.Array:
    values, bounds = shingle_sets(texts)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _tokens_with_count(sets: DataFrame, column: str) -> DataFrame:
    """Each set's tokens that another set has too, as ``shared``: (df, token)."""
    postings = sets.select("set_id", F.explode(column).alias("token"))
    common = postings.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    return postings.join(common, "token").groupBy("set_id").agg(F.collect_list(F.struct("df", "token")).alias("shared"))


def promising(sets: DataFrame) -> DataFrame:
    """The ids of the sets whose heads have enough tokens in common with other heads for a link."""
    least = F.floor(F.ceil(F.col("n") * PERCENT / 100) / 8) + 1
    # Row numbers stand for the sets here: unlike the hashed ids, they compress well in the shuffle.
    counted = sets.select("row", F.explode("head").alias("token"))
    common = saved(counted.groupBy("token").agg(F.count("*").alias("df")).where("df > 1").select("token"), "common-tokens")
    free_shuffles(sets.sparkSession)
    return (counted.join(common, "token").groupBy("row").agg(F.count("*").alias("common")).join(sets.select("row", "set_id", "n"), "row")
            .where(F.col("common") >= least).select("set_id"))


def prefixes(sets: DataFrame) -> DataFrame:
    """Sets that may link to another, with their prefixes under three token orders.

    A token that no other set has is of no use for a link, so a set needs
    three quarters of its tokens ``shared``.  Under any order, two linked sets have
    a token in common among their first (shared - needed + 1) shared
    tokens.  The first order goes from rare to frequent, so that passages which
    many texts hold seldom count; two orders by hash follow.  ``typical`` is
    the mean frequency of a set's shared tokens: the original of many near copies has the highest.
    """
    found = (_tokens_with_count(sets, "tokens").join(sets.select("set_id", "n"), "set_id").withColumn("common", F.size("shared"))
             .withColumn("length", F.col("common") - F.ceil(F.col("n") * PERCENT / 100).cast("int") + 1).where("length > 0"))

    def first(rank) -> Column:
        ranked = F.array_sort(F.transform("shared", lambda t: F.struct(rank(t).alias("rank"), t["token"].alias("token"))))
        return F.transform(F.slice(ranked, 1, F.col("length")), lambda t: t["token"])
    typical = F.aggregate("shared", F.lit(0.0), lambda total, t: total + t["df"]) / F.col("n")
    return found.select("set_id", "n", "common", typical.alias("typical"), first(lambda t: t["df"]).alias("rare"),
                        first(lambda t: F.xxhash64(t["token"], F.lit(1))).alias("second"), first(lambda t: F.xxhash64(t["token"], F.lit(2))).alias("third"))


def may_link(a: str, b: str, common: Column | None = None) -> Column:
    """Whether sets of these sizes can reach the threshold if they have at most ``common`` tokens in common.

    By default that is the number of tokens either has in common with any set.
    """
    common = F.least(f"{a}_common", f"{b}_common") if common is None else common
    return common * (100 + PERCENT) >= (F.col(f"{a}_n") + F.col(f"{b}_n")) * PERCENT


def most_in_common(a: str, b: str) -> Column:
    """A bound for two sets that were compared with the same leader.

    They share at most the smaller overlap with it, and the smaller number of other shared tokens.
    """
    others = F.least(*(F.col(f"{x}_common") - F.col(f"{x}_with_leader") for x in (a, b)))
    return F.when(F.col(f"{a}_leader") == F.col(f"{b}_leader"), F.least(f"{a}_with_leader", f"{b}_with_leader") + others).otherwise(F.least(f"{a}_common", f"{b}_common"))


def _side(table: DataFrame, name: str) -> DataFrame:
    return table.select(*(F.col(c).alias(c if c in ("token", "band", "central") else name if c == "set_id" else f"{name}_{c}") for c in table.columns))


def compared(pairs: DataFrame, keys: DataFrame, tokens: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that pass the filters of both hash orders, with their sizes and exact ``overlap``."""
    orders = keys.select("set_id", "second", "third")
    likely = (pairs.join(_side(orders, "a"), "a").join(_side(orders, "b"), "b")
              .where(F.arrays_overlap("a_second", "b_second") & F.arrays_overlap("a_third", "b_third")).select("a", "b"))
    return (likely.join(_side(tokens, "a"), "a").join(_side(tokens, "b"), "b")
            .select("a", "b", "a_n", "b_n", F.size(F.array_intersect("a_tokens", "b_tokens")).alias("overlap")))


def _size_band(n: Column) -> Column:
    """A number for all sizes within about 5%; a larger size never has a lower one."""
    return F.floor(F.log(n.cast("double")) / math.log(1.05)).cast("int")


def key_sides(placed: DataFrame, all_pairs_up_to: int = ALL_PAIRS_UP_TO) -> tuple[DataFrame, DataFrame]:
    """The larger and the smaller sets of possible pairs, to be joined on token, band and central.

    ``placed`` has a row per set and key, with the component (root) that most sets of the key
    belong to as ``central_root`` and their number as ``sets``.  Keys with many sets would make all
    pairs of them.  There, the larger set of a pair looks only for sizes that could still
    link with it, given how many of its tokens other sets have, and two sets of the
    central component never meet.
    """
    hot, central = F.col("sets") > all_pairs_up_to, F.col("root") == F.col("central_root")
    smallest = F.ceil(F.col("n") * PERCENT / 100)
    largest = F.least(F.col("n"), F.floor(F.col("common") * (100 + PERCENT) / PERCENT) - F.col("n"))
    bands = F.when(~hot, F.array(F.lit(-1))).when(largest >= smallest, F.sequence(_size_band(smallest), _size_band(largest)))
    partners = F.when(hot & ~central, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    placed_columns = [c for c in placed.columns if c not in ("sets", "central_root")]
    larger = placed.withColumn("band", F.explode(bands)).withColumn("central", F.explode(partners))
    smaller = placed.withColumn("band", F.when(hot, _size_band(F.col("n"))).otherwise(-1)).withColumn("central", hot & central)
    return larger.select(*placed_columns, "band", "central"), smaller.select(*placed_columns, "band", "central")


def similar_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: row_key, doc_id, n_shingles, component_id, the smallest id that links lead to, and root.

    Ids may be null or repeated, so component_id can be the same for unrelated
    texts; ``root`` tells their components apart.

    Texts with equal shingle sets are one set from the start.  Sets with a
    common key are then compared in two steps that together miss no link:
    first each with the most typical set of the key, which connects large
    groups of near copies with few comparisons; then, in keys whose sets are still in
    several components, those pairs across these that can reach the threshold.  Texts without words (null
    and empty ones too) are linked with nothing.  Null ids count only where a component has no other.
    """
    heads = F.arrow_udf(_heads, "struct<n:long,set_id:long,head:array<long>>")
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                             row_key(F.col(id_col), F.col(text_col)).alias("row_key"), heads(F.col(text_col)).alias("s"))
                 .select("row", "doc_id", "row_key", "s.*"), "shingle-heads")
    copies = saved(rows.where("n > 0").groupBy("set_id").agg(F.min("row").alias("first"), F.count("*").alias("copies")).where("copies > 1"), "equal-sets")
    sets = (rows.where("n > 0").join(hint_small(copies.select("set_id", "first"), 500_000), "set_id", "left")
            .where(F.col("first").isNull() | (F.col("first") == F.col("row"))).select("row", "set_id", "row_key", "n", "head"))
    chosen = saved(sets.select("set_id", "row_key", "n").join(promising(sets), "set_id"), "promising-sets")
    free_shuffles(docs.sparkSession)
    tokens = saved(docs.select(row_key(F.col(id_col), F.col(text_col)).alias("row_key"), F.col(text_col).alias("text"))
                   .join(hint_small(chosen, 500_000), "row_key").select("set_id", "n", F.arrow_udf(_tokens, "array<long>")("text").alias("tokens"))
                   .dropDuplicates(["set_id"]), "promising-tokens")
    keys = saved(prefixes(tokens), "prefixes")

    postings = saved(keys.select("set_id", "n", "common", "typical", F.explode("rare").alias("token")), "postings")
    leaders = postings.groupBy("token").agg(F.max(F.struct("typical", "set_id", "n", "common")).alias("a"), F.count("*").alias("sets")).where("sets > 1")
    leaders = leaders.select("token", F.col("a.set_id").alias("a"), F.col("a.n").alias("a_n"), F.col("a.common").alias("a_common"))
    members = _side(postings.drop("typical"), "b")
    first = members.join(leaders, "token").where((F.col("a") != F.col("b")) & may_link("a", "b")).select("a", "b").distinct()
    first = saved(compared(first, keys, tokens), "compared-with-leaders")
    links = first.where(may_link("a", "b", F.col("overlap")))
    roots = connected_components(links)

    # Of the leaders that a set was compared with, the most typical one; a set without any leads itself.
    leader = (first.join(keys.select(F.col("set_id").alias("a"), "typical"), "a").groupBy(F.col("b").alias("set_id"))
              .agg(F.max(F.struct("typical", F.col("a").alias("id"), "overlap")).alias("leader")))
    state = saved(keys.select("set_id").join(leader, "set_id", "left").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
                  .select("set_id", F.coalesce("root", "set_id").alias("root"), F.coalesce("leader.id", "set_id").alias("leader"), F.col("leader.overlap").alias("overlap")), "set-states")
    placed = postings.drop("typical").join(state, "set_id").withColumn("with_leader", F.least(F.coalesce("overlap", "common"), "common")).drop("overlap")
    # Counted by component first, so that no task gets all sets of a frequent key.
    unfinished = (placed.groupBy("token", "root").agg(F.count("*").alias("sets")).groupBy("token")
                  .agg(F.max(F.struct("sets", "root"))["root"].alias("central_root"), F.sum("sets").alias("sets"), F.count("*").alias("roots"))
                  .where("roots > 1").drop("roots"))
    # The long key lists join last, when only the keys that still matter are left.
    placed = saved(placed.join(unfinished, "token"), "unfinished-postings").join(keys.select("set_id", "rare"), "set_id")
    free_shuffles(docs.sparkSession)
    # A pair with several keys in common counts at the lowest of them only.
    once = F.col("token") == F.array_min(F.array_intersect("a_rare", "b_rare"))
    larger, smaller = key_sides(placed)
    in_order = (F.col("a_n") > F.col("b_n")) | ((F.col("a_n") == F.col("b_n")) & (F.col("a") > F.col("b")))
    across = (_side(larger, "a").join(_side(smaller, "b"), ["token", "band", "central"])
              .where(in_order & (F.col("a_root") != F.col("b_root")) & may_link("a", "b", most_in_common("a", "b")) & once).select("a", "b"))
    roots = connected_components(links.unionByName(compared(across, keys, tokens).where(may_link("a", "b", F.col("overlap")))))

    members = rows.select("row_key", "doc_id", "n", "set_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    members = saved(members, "members")
    lowest = members.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return (members.join(lowest, "root", "left")
            .select("row_key", "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("lowest")).otherwise(F.col("doc_id")).alias("component_id"), "root"))


def one_per_component(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, but of each component only the one with the smallest id.

    Unrelated texts all stay, also those without an id or with the same one.
    Texts without words all stay, but for repeated rows.
    """
    members = saved(similar_components(docs, id_col, text_col), "components")
    # Only components of several rows decide anything; a row that is alone stays without a look-up.
    groups = (members.where("n_shingles > 0").groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("best"), F.count("*").alias("n"))
              .where("n > 1"))
    leave = (members.where("n_shingles > 0").join(groups, "root")
             .where(F.col("row_key") != F.col("best.row_key")).select("row_key").distinct())
    keyed = docs.select(F.struct("*").alias("doc"), row_key(F.col(id_col), F.col(text_col)).alias("row_key"))
    kept = keyed.join(hint_small(saved(leave, "near-copies"), 500_000), "row_key", "left_anti")
    repeated = saved(members.groupBy("row_key").count().where("count > 1").select("row_key"), "repeated-rows")
    if not repeated.isEmpty():
        twice = hint_small(repeated, 500_000)
        kept = kept.join(twice, "row_key", "left_anti").unionByName(kept.join(twice, "row_key", "left_semi").dropDuplicates(["row_key"]))
    return kept.select("doc.*")

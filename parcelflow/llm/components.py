"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: node, root.

    ``links`` has the long columns ``a`` and ``b``.  In each round every node
    joins its lowest neighbour, or itself, and the links between the joined
    nodes go on to the next.  From the second round on, "lowest" follows a hash that changes each round,
    so a long chain shrinks by a constant factor.  Every round is written.
    """
    both = links.where("a <> b").select("a", "b")
    edges = saved(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots, turn = edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct(), 0
    while not edges.isEmpty():
        rank = (lambda x: x) if not turn else (lambda x, t=turn: F.xxhash64(x, F.lit(t)))
        lowest = F.min(F.struct(rank(F.col("b")).alias("rank"), F.col("b").alias("to")))
        own = F.struct(rank(F.col("a")).alias("rank"), F.col("a").alias("to"))
        step = saved(edges.groupBy("a").agg(lowest.alias("low")).select("a", F.least("low", own)["to"].alias("to")), "steps")
        roots = saved(roots.join(step.withColumnRenamed("a", "root"), "root", "left").select("node", F.coalesce("to", "root").alias("root")), "roots")
        edges = saved(edges.join(step.withColumnRenamed("to", "x"), "a").join(step.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
                      .where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
        turn += 1
    return roots

"""Assign topic messages to the micro-batches of the stream's offset log.

A batch owns, per topic partition, the half-open offset range
``[start_offset, end_offset)``.  Matching a message to its range is a range
join.  To keep it an equi-join that partitions evenly no matter how few
topic partitions exist, offsets are cut into fixed-width buckets: every
range is exploded into the buckets it touches and messages join on
``(topic, partition, bucket)`` before the exact range test.  Each message
meets only the few ranges sharing its bucket.

The exploded log is broadcast only after its row count is checked against a
bound; above the bound both sides shuffle on the bucketed key instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 4096
# Largest exploded log (rows) that is shipped to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def offset_bucket(offset_col: str, width: int) -> F.Column:
    return F.expr(f"`{offset_col}` div {int(width)}")


def is_in(column: str, ids: list[int]) -> F.Column:
    """Whether a column holds one of the ids.

    The list is given as text: a Python column object for each id takes
    about a millisecond, which adds up where many plans name many batches.
    """
    return F.expr(f"{column} IN ({', '.join(f'{int(i)}L' for i in ids) or 'NULL'})")


def batch_ranges(batch_log: DataFrame, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Non-empty offset ranges of the log, one row per bucket they touch."""
    return (batch_log
            .where(F.col("end_offset") > F.col("start_offset"))
            .select("batch_id", "topic", "partition", "start_offset", "end_offset",
                    F.col("planned_at").alias("batch_ts"),
                    F.explode(F.sequence(offset_bucket("start_offset", width),
                                         F.expr(f"(end_offset - 1) div {int(width)}")))
                    .alias("bucket")))


def exploded_rows(batch_log: DataFrame, width: int = DEFAULT_BUCKET_WIDTH) -> int:
    """Rows the exploded log will have, computed without exploding it."""
    row = (batch_log.where(F.col("end_offset") > F.col("start_offset"))
           .agg(F.sum(F.expr(f"(end_offset - 1) div {int(width)} - start_offset div {int(width)} + 1"))
                .alias("n"))
           .first())
    return int(row["n"] or 0)


def assign_batches(messages: DataFrame, batch_log: DataFrame,
                   width: int = DEFAULT_BUCKET_WIDTH,
                   broadcast_limit: int = BROADCAST_ROW_LIMIT,
                   keep_bucket: bool = False, how: str = "inner") -> DataFrame:
    """Messages inside a logged batch, with ``batch_id`` and ``batch_ts``.

    Messages outside every range (appended after the stream stopped) are
    left out, or kept with null batch columns when ``how="left"``.  Ranges
    of one partition do not overlap, so a message gets at most one batch.
    Copies of a message all stay, whichever way the log is joined.
    """
    ranges = batch_ranges(batch_log, width)
    if exploded_rows(batch_log, width) <= broadcast_limit:
        ranges = F.broadcast(ranges)
    else:
        # Too large to ship everywhere: a sort-merge join on the bucketed
        # key, never an automatic broadcast from an underestimated size.
        # A bucket that copies make hot is split by adaptive execution.
        ranges = ranges.hint("merge")
    msgs = messages.withColumn("bucket", offset_bucket("offset", width))
    cond = ((msgs["topic"] == ranges["topic"]) & (msgs["partition"] == ranges["partition"])
            & (msgs["bucket"] == ranges["bucket"])
            & (msgs["offset"] >= ranges["start_offset"]) & (msgs["offset"] < ranges["end_offset"]))
    out = msgs.join(ranges, cond, how).select(
        msgs["*"], ranges["batch_id"], ranges["batch_ts"])
    return out if keep_bucket else out.drop("bucket")

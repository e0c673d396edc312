"""The export's path keeps account of every order; a compacted archive holds the same rows."""

import pytest
from pyspark.sql import functions as F

from parcelflow.plans import compaction
from parcelflow.sources import stores
from parcelflow.sources.stores import read_stored, write_batches


class Connection:
    """Stands in for a database connection and notes what it is told."""

    def __init__(self, fail_at=None):
        self.said, self.fail_at = [], fail_at

    def __getattr__(self, name):
        def call(*args):
            self.said.append((name, *args))
            if args and args[0] == self.fail_at:
                raise OSError("connection lost")
            return self
        return call


def test_a_database_replaces_batches_in_one_transaction(spark):
    quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get("jdbc:postgresql://host/db").quoteIdentifier
    delete, insert = stores.replace_statements("shipment_stats", ["batch_id", "timestamp"], [3, 4], quote)
    assert delete == 'DELETE FROM "shipment_stats" WHERE "batch_id" IN (3, 4)'
    assert insert == 'INSERT INTO "shipment_stats" ("batch_id", "timestamp") SELECT "batch_id", "timestamp" FROM "shipment_stats_staging"'
    good, bad = Connection(), Connection(fail_at=insert)
    stores.run_in_transaction(good, [delete, insert])
    assert [s for s in good.said if s[0] != "createStatement"] == [("setAutoCommit", False), ("executeUpdate", delete), ("close",), ("executeUpdate", insert), ("close",), ("commit",), ("close",)]
    with pytest.raises(OSError):
        stores.run_in_transaction(bad, [delete, insert])
    assert bad.said[-2:] == [("rollback",), ("close",)] and ("commit",) not in bad.said


def archived(spark, batches, mark):
    """Made-up archive rows: two batches a day, three events each."""
    return spark.createDataFrame([(f"{mark}-{b}-{i}", b, i) for b in batches for i in range(3)], "shipment_id string, batch_id long, offset long").select(
        "*", F.timestamp_add("HOUR", F.col("batch_id") * 12, F.lit("2025-03-03").cast("timestamp")).alias("inserted_at"))


def test_a_compacted_archive_holds_every_row_and_takes_rewrites(spark, workdir):
    write_batches(archived(spark, range(6), "a"), workdir, "shipments")
    before = read_stored(spark, workdir, "shipments").collect()
    days = compaction.compact_archive(spark, workdir).groupBy("archive_date").agg(F.count_distinct("file").alias("files")).collect()
    assert [r["files"] for r in days] == [1, 1, 1]
    assert sorted(compaction.read_archive(spark, workdir).collect(), key=str) == sorted(before, key=str)
    write_batches(archived(spark, [2, 6], "b"), workdir, "shipments")
    for _ in range(2):  # read from both places, then compacted again
        got = {r["shipment_id"] for r in compaction.read_archive(spark, workdir).collect()}
        assert got == {f"{'b' if b in (2, 6) else 'a'}-{b}-{i}" for b in range(7) for i in range(3)}
        assert compaction.read_archive(spark, workdir).count() == 21
        compaction.compact_archive(spark, workdir, rows_per_file=2)


def test_every_file_of_a_compacted_archive_has_a_task_of_its_own(spark, workdir):
    write_batches(archived(spark, range(12), "a"), workdir, "shipments")
    files = {r["file"] for r in compaction.compact_archive(spark, workdir, rows_per_file=3).select("file").distinct().collect()}
    tasks = {path.rsplit("/", 1)[1].split("-")[1] for path in files}
    assert len(files) == len(tasks) == 12

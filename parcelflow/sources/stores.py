"""Stored outputs: per-batch tables and document collections.

Every output is a folder of Parquet (or JSON) files partitioned by
``batch_id``.  Writes use dynamic partition overwrite, so writing a batch
replaces exactly that batch's rows: a replayed or rerun batch never
duplicates rows, and batches that are not rewritten stay untouched.

A relational database can be the target instead (``format="jdbc"``): the
rows go to a staging table first, and one transaction then replaces the
batches in the table itself.  A document store connector (for
example ``format="mongodb"``) is used when its package is on the class
path; it upserts on the declared key.

Reading a table that was never written yields an empty DataFrame with the
declared columns, so reports over an empty system read zeros, not errors.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.schemas import TABLE_SCHEMAS
from parcelflow.session import new_work_dir

FOLDER_FORMATS = ("parquet", "json", "orc")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


@contextmanager
def written_once(df: DataFrame, name: str):
    """``df`` as a table in the shared working folder, for as long as the block runs.

    For rows that several outputs are made from.  Unlike cached rows they
    take no memory of the executors, and losing one costs a re-read.
    The folder is new, and goes when the block ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Columns of ``df`` in the declared order and types of table ``name``.

    A column the table does not declare fails the write instead of being
    dropped silently; a declared column the rows lack is written as null.
    """
    schema = TABLE_SCHEMAS[name]
    unknown = [c for c in df.columns if c not in schema.fieldNames()]
    if unknown:
        raise ValueError(f"table {name} has no column(s) {unknown}")
    return df.select(*[
        (F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def replace_statements(name: str, columns: list[str], batch_ids: list[int], quote: Callable[[str], str]) -> list[str]:
    """The SQL that replaces some batches of a table by the rows of its staging table."""
    listed = ", ".join(map(quote, columns))
    ids = ", ".join(str(int(b)) for b in batch_ids)
    return [f"DELETE FROM {quote(name)} WHERE {quote('batch_id')} IN ({ids})",
            f"INSERT INTO {quote(name)} ({listed}) SELECT {listed} FROM {quote(name + '_staging')}"]


def run_in_transaction(connection, statements: list[str]) -> None:
    """Run all statements or none on a JDBC connection, and close it."""
    try:
        connection.setAutoCommit(False)
        try:
            for sql in statements:
                statement = connection.createStatement()
                statement.executeUpdate(sql)
                statement.close()
            connection.commit()
        except Exception:
            connection.rollback()
            raise
    finally:
        connection.close()


def _write_jdbc(rows: DataFrame, name: str, options: dict, batch_ids: list[int] | None) -> None:
    """Replace batches of a database table, so that a batch written again leaves no row twice.

    ``options`` are those of Spark's JDBC writer.  Only the staging table is
    written by many tasks; readers see the old batches or the new ones.
    """
    if batch_ids is None:
        batch_ids = [r["batch_id"] for r in rows.select("batch_id").distinct().collect()]
    if not batch_ids:
        return
    jvm = rows.sparkSession._jvm
    dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(options["url"])
    quoted = dialect.quoteIdentifier(name)
    rows.limit(0).write.format("jdbc").options(**{**options, "dbtable": quoted}).mode("append").save()  # creates a missing table
    rows.write.format("jdbc").options(**{**options, "dbtable": dialect.quoteIdentifier(f"{name}_staging")}).mode("overwrite").save()
    settings = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(jvm.PythonUtils.toScalaMap({**options, "dbtable": quoted}))
    run_in_transaction(dialect.createConnectionFactory(settings).apply(-1), replace_statements(name, rows.columns, batch_ids, dialect.quoteIdentifier))


def write_batches(df: DataFrame, root: str, name: str, fmt: str = "parquet",
                  options: dict | None = None, rebalance: bool = True, batch_ids: list[int] | None = None) -> None:
    """Replace the rows of every batch present in ``df`` in table ``name``.

    In a database, the batches ``batch_ids`` are replaced, even those without rows.

    With ``rebalance`` the rows are first gathered by batch (adaptive
    execution still splits an oversized batch), so a batch is stored as one
    or a few files rather than one per task of the producing stage.
    Callers whose rows already follow the batch layout pass False.
    """
    rows = conform(df, name)
    if rebalance and fmt in FOLDER_FORMATS:
        rows = rows.hint("rebalance", "batch_id")
    options = dict(options or {})
    if fmt == "json":  # by default, JSON text keeps milliseconds only
        options.setdefault("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    if fmt in FOLDER_FORMATS:
        (rows.write.format(fmt).options(**options).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .save(table_path(root, name)))
    elif fmt == "jdbc":
        _write_jdbc(rows, name, options, batch_ids)
    else:
        # External document store: append by key; the connector's upsert
        # options (key fields) make a replay replace its own documents.
        rows.write.format(fmt).options(**options).mode("append").save()


def write_many(frames: dict, root: str, fmt: str = "parquet", options: dict | None = None,
               isolate_failures: bool = False, threads: int = 6, batch_ids: list[int] | None = None,
               rebalance: bool = True) -> dict:
    """Write several tables as concurrent Spark jobs; return failures by table.

    ``frames`` maps a table name to a DataFrame or to a function returning
    one (built inside the job's thread, so a failing build counts as a
    failing write).  Without ``isolate_failures`` the first failure raises.
    """
    failures = {}

    def run(name, frame):
        write_batches(frame() if callable(frame) else frame, root, name, fmt, options, rebalance, batch_ids)

    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = {pool.submit(run, name, frame): name for name, frame in frames.items()}
        for future in as_completed(futures):
            err = future.exception()
            if err is not None:
                if not isolate_failures:
                    raise err
                failures[futures[future]] = err
    return failures


def read_stored(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
                options: dict | None = None) -> DataFrame:
    """A stored table with its declared schema; empty when never written."""
    schema = TABLE_SCHEMAS[name]
    try:
        if fmt in FOLDER_FORMATS:
            df = spark.read.format(fmt).schema(schema).options(**(options or {})).load(table_path(root, name))
        else:
            df = spark.read.format(fmt).options(dbtable=name, **(options or {})).load()
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def bootstrap(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Create every missing output table, empty, with its declared schema."""
    def missing(name):
        try:
            spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name)).limit(0).collect()
            return False
        except AnalysisException:
            return True

    def create(name):
        (spark.createDataFrame([], TABLE_SCHEMAS[name]).write.mode("overwrite")
         .partitionBy("batch_id").parquet(table_path(root, name)))

    todo = [n for n in (names or list(TABLE_SCHEMAS)) if missing(n)]
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(create, todo))
    return todo


def rows_per_batch(spark: SparkSession, root: str, names: list[str], label: str = "table_name",
                   fmt: str = "parquet") -> DataFrame:
    """Rows stored per table and batch, for the tables named (zero counts omitted)."""
    parts = [read_stored(spark, root, n, fmt).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias(label), "batch_id", "rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("rows") > 0)

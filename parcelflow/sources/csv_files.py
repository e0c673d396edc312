"""Order-item CSV files: Latin-1, a header row, RFC 4180 quoting.

Headers are matched to the export's column names trimmed and without
regard to case, so a file whose header reads ``  Order_Item_ID`` still
lands in ``order_item_id``.  Cells are kept exactly as written (blanks,
case and accents); an empty cell is null.  Quoted fields may span lines,
so files are parsed whole (``multiLine``): a large export should arrive as
many files, which are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.schemas import ORDER_ITEM_COLUMNS

CSV_OPTIONS = {
    "header": "true",
    "encoding": "ISO-8859-1",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def _canonical(name: str) -> str:
    return name.strip().lower()


def conform_order_items(raw: DataFrame) -> DataFrame:
    """Rename header columns to the export's names and type the item code."""
    by_key = {_canonical(c): c for c in raw.columns}
    cols = []
    for name in ORDER_ITEM_COLUMNS:
        source = by_key.get(name)
        col = F.col(f"`{source}`") if source is not None else F.lit(None).cast("string")
        if name == "order_item_id":
            col = F.trim(col).try_cast("bigint")
        cols.append(col.alias(name))
    return raw.select(*cols)


# Columns a reader of the export looks at first; the rest follow in export order.
LEADING_COLUMNS = ["order_item_id", "order_id", "customer_city", "product_name", "sales",
                   "order_item_quantity", "shipping_mode"]


def read_order_item_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read order-item CSV files into raw text cells, one row per data line."""
    raw = conform_order_items(spark.read.options(**CSV_OPTIONS).csv(path))
    return raw.select(*LEADING_COLUMNS, *[c for c in raw.columns if c not in LEADING_COLUMNS])


def order_item_csv_schema(header: list[str]) -> T.StructType:
    """A fixed all-text schema in the order of a known header, for streams."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in header])


def write_order_item_csv(order_items: DataFrame, path: str, files: int | None = None, rows_per_file: int = 0) -> None:
    """Write order items as Latin-1 CSV that ``read_order_item_csv`` reads back intact.

    A reader takes each file in one task, so ``rows_per_file`` (0: no limit)
    lets the number of files grow with the export.
    """
    out = order_items.select(*[F.col(c).cast("string").alias(c) for c in ORDER_ITEM_COLUMNS])
    if files:
        out = out.repartition(files)
    (out.write.mode("overwrite").options(**{k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"},
                                          quoteAll="false", maxRecordsPerFile=rows_per_file)
     .csv(path))

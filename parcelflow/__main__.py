"""Command line: run a report, the backfill, the ingest or the stream job.

    python -m parcelflow report carrier_rollup --data DIR [--out DIR]
    python -m parcelflow report carrier_rollup --store DIR    (from stored summaries)
    python -m parcelflow backfill --data DIR --out DIR
    python -m parcelflow ingest --data DIR --out DIR          (or --csv PATH)
    python -m parcelflow publish --data DIR --out DIR (--topic FOLDER | --kafka HOST:PORT)
    python -m parcelflow stream --topic FOLDER --out DIR --checkpoint DIR [--log DIR]
    python -m parcelflow stream --kafka HOST:PORT --out DIR --checkpoint DIR

Reports are printed, or written as Parquet with ``--out``.  Without
``--master`` the session comes from spark-submit or a local default.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from parcelflow.plans import backfill, ingest, stored
from parcelflow.plans import tables as jobs
from parcelflow.session import configure, local_session
from parcelflow.sources.csv_files import read_order_item_csv
from parcelflow.sources.tables import read_batch_log, read_order_items
from parcelflow.sources.topic import read_topic_stream
from parcelflow.streaming import fanout

REPORTS = {name: getattr(jobs, name) for name in dir(jobs)
           if not name.startswith("_") and callable(getattr(jobs, name))
           and name not in {"batched_events", "batched_messages", "all_events", "assign_batches",
                            "read_batch_log", "read_messages", "read_order_items", "new_work_dir"}
           and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__}
REPORTS.update({name: getattr(ingest, name) for name in
                ("event_from_order_item", "reject_bad_rows", "ingest_accounting", "encode_events",
                 "export_carrier_report", "export_category_report")})
REPORTS.update({name: getattr(stored, name) for name in
                ("document_sink", "relational_sink", "summary_table_scan", "table_bootstrap")})


def _session(master: str | None) -> SparkSession:
    if master:
        return local_session(cores=int(master)) if master.isdigit() else \
            configure(SparkSession.builder.master(master).getOrCreate())
    active = SparkSession.getActiveSession()
    return configure(active) if active else local_session()


def _show(df: DataFrame, rows: int, rest: str) -> None:
    """Print the first rows, and say so if there are more."""
    first = df.take(rows + 1)
    df.sparkSession.createDataFrame(first[:rows], df.schema).show(rows, truncate=False)
    if len(first) > rows:
        print(f"These are the first {rows} rows; {rest}.")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="parcelflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", help="Spark master, or a number of local cores")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="compute one report")
    rep.add_argument("name", choices=sorted(set(REPORTS) | set(stored.STORED_REPORTS)))
    where = rep.add_mutually_exclusive_group(required=True)
    where.add_argument("--data", help="folder of landed tables")
    where.add_argument("--store", help="root of stored per-batch tables")
    rep.add_argument("--out")
    bf = sub.add_parser("backfill", help="write every per-batch output for all logged batches")
    bf.add_argument("--data", required=True)
    bf.add_argument("--out", required=True)
    ing = sub.add_parser("ingest", help="validate and type the order-item export")
    src = ing.add_mutually_exclusive_group(required=True)
    src.add_argument("--data")
    src.add_argument("--csv")
    ing.add_argument("--out", required=True)
    pub = sub.add_parser("publish", help="publish the order-item export to the topic; rejects and counts go to --out")
    exported = pub.add_mutually_exclusive_group(required=True)
    exported.add_argument("--data")
    exported.add_argument("--csv")
    to = pub.add_mutually_exclusive_group(required=True)
    to.add_argument("--topic", help="envelope folder")
    to.add_argument("--kafka", help="bootstrap servers")
    pub.add_argument("--out", required=True)
    st = sub.add_parser("stream", help="run the stream job until the topic is drained")
    topic = st.add_mutually_exclusive_group(required=True)
    topic.add_argument("--topic", help="envelope folder")
    topic.add_argument("--kafka", help="bootstrap servers")
    st.add_argument("--out", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--log", help="data folder whose offset log labels replayed batches")
    st.add_argument("--max-offsets", type=int, default=1000)
    st.add_argument("--continuous", action="store_true", help="keep running instead of draining")
    st.add_argument("--every", help='with --continuous, start a batch at this interval, e.g. "3 seconds"')
    args = parser.parse_args(argv)

    spark = _session(args.master)
    if args.command == "report":
        df = (stored.report_from_store(spark, args.store, args.name) if args.store
              else REPORTS[args.name](spark, args.data))
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            _show(df, 50, "--out writes them all")
    elif args.command == "backfill":
        _show(backfill.batch_backfill(spark, args.data, args.out).orderBy("table_name", "batch_id"), 1000, "the tables in --out hold them all")
    elif args.command == "ingest":
        if args.csv:
            ingest.ingest_csv(spark, args.csv, args.out)
        else:
            ingest.order_item_ingest(spark, args.data, args.out)
        spark.read.parquet(f"{args.out}/accounting").show()
    elif args.command == "publish":
        items = read_order_item_csv(spark, args.csv) if args.csv else read_order_items(spark, args.data)
        ingest.run_publish(spark, items, args.topic, args.out, bootstrap_servers=args.kafka).show()
    elif args.command == "stream":
        stream = read_topic_stream(spark, args.topic, bootstrap_servers=args.kafka,
                                   max_offsets_per_trigger=args.max_offsets,
                                   max_files_per_trigger=None if args.kafka else 1)
        log = read_batch_log(spark, args.log) if args.log else None
        if not args.continuous:
            trigger = {"availableNow": True}
        else:
            trigger = {"processingTime": args.every} if args.every else None
        query = fanout.start_fanout(spark, stream, args.out, args.checkpoint, log, trigger)
        fanout.run_to_end(query)
    return 0


if __name__ == "__main__":
    sys.exit(main())

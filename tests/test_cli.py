"""The command line runs a report and writes it."""

from parcelflow.__main__ import main


def test_report_to_parquet(spark, sf0001, workdir):
    assert main(["report", "carrier_rollup", "--data", sf0001, "--out", f"{workdir}/report"]) == 0
    written = spark.read.parquet(f"{workdir}/report")
    assert written.columns == ["carrier_name", "total_shipments", "avg_delivery_days", "on_time_rate",
                               "delayed_shipments"]
    assert written.count() > 0

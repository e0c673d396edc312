"""Level 2: reports across batches, read from the stored level 1 tables.

The stored tables hold per-batch means, so the default reports take plain
means of batch means, exactly as the dashboard always showed them.  The
``*_weighted`` variants compute true event-level means from the events and
do not depend on where batch boundaries fall.

Top-k reports sort on the aggregate, nulls last, with ties broken on the
group key ascending; ``orderBy(...).limit(k)`` plans as a per-partition
top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.events import count_where, is_late, is_on_time
from parcelflow.functions.numbers import MONEY_TYPE, money, round_half_up, round_money, safe_pct
from parcelflow.operators.contract import accepted_for
from parcelflow.operators.prefix import running_sums

STATS_COLUMNS = ["total_shipments", "delivered", "in_transit", "delayed", "avg_delivery_days",
                 "on_time_delivery_rate", "timestamp"]


def latest_stats(shipment_stats: DataFrame) -> DataFrame:
    """The totals row of the newest batch (by clock, then batch id), or zeros.

    A global ``max_by`` keeps this a single aggregate with map-side partial
    results; a global aggregate yields one row even on empty input.
    """
    row = F.struct(*[F.col(c) for c in STATS_COLUMNS])
    latest = shipment_stats.agg(
        F.max_by(row, F.struct(F.col("timestamp"), F.col("batch_id"))).alias("r"))
    return latest.select("r.*").select(*stats_or_zeros())


def stats_or_zeros() -> list[Column]:
    """The columns of a totals row, zeros for missing values."""
    zero = {"total_shipments": 0, "delivered": 0, "in_transit": 0, "delayed": 0,
            "avg_delivery_days": 0.0, "on_time_delivery_rate": 0.0}
    return [F.coalesce(F.col(c), F.lit(zero[c])).alias(c) for c in STATS_COLUMNS[:-1]] + [F.col("timestamp")]


def carrier_rollup(carrier_performance: DataFrame) -> DataFrame:
    """Carrier report: summed counts and plain means of batch means."""
    return (carrier_performance.groupBy("carrier_name")
            .agg(F.sum("total_shipments").alias("total_shipments"),
                 F.avg("avg_delivery_days").alias("avg_delivery_days"),
                 F.avg("on_time_rate").alias("on_time_rate"),
                 F.sum("delayed_shipments").alias("delayed_shipments"))
            .orderBy(F.col("total_shipments").desc_nulls_last(), F.col("carrier_name").asc()))


def carrier_rollup_weighted(events: DataFrame) -> DataFrame:
    """Carrier report with event-level means, independent of batching."""
    return (accepted_for(events, "carrier_performance")
            .groupBy(F.col("shipping_mode").alias("carrier_name"))
            .agg(F.count(F.lit(1)).alias("total_shipments"),
                 F.avg("days_for_shipping_real").alias("avg_delivery_days"),
                 count_where(is_late()).alias("delayed_shipments"))
            .select("carrier_name", "total_shipments", "avg_delivery_days",
                    safe_pct(F.col("delayed_shipments"), F.col("total_shipments")).alias("on_time_rate"),
                    "delayed_shipments")
            .orderBy(F.col("total_shipments").desc(), F.col("carrier_name").asc()))


def _top_sales(df: DataFrame, k: int) -> DataFrame:
    return df.orderBy(F.col("total_sales").desc_nulls_last(), F.col("category_name").asc()).limit(k)


def top_categories(category_analytics: DataFrame, k: int = 20) -> DataFrame:
    """Top k categories by summed stored sales, with plain means of batch means."""
    agg = (category_analytics.groupBy("category_name")
           .agg(F.sum("total_shipments").alias("total_shipments"),
                F.sum("total_sales").cast(MONEY_TYPE).alias("total_sales"),
                F.avg("avg_quantity").alias("avg_quantity"),
                F.avg(F.col("avg_price").cast("double")).alias("avg_price")))
    return _top_sales(agg, k)


def top_categories_weighted(events: DataFrame, k: int = 20) -> DataFrame:
    """Top k categories by sales with event-level mean quantity and price.

    Sales are still rounded to cents per batch before they are summed, as
    the stored totals are; only the means change.
    """
    per_batch = (accepted_for(events, "category_analytics")
                 .groupBy("batch_id", "category_name")
                 .agg(F.count(F.lit(1)).alias("n"),
                      round_money(F.sum(money(F.col("sales")))).alias("sales"),
                      F.sum("order_item_quantity").alias("qty_sum"),
                      F.count("order_item_quantity").alias("qty_n"),
                      F.sum(money(F.col("product_price"))).alias("price_sum"),
                      F.count(money(F.col("product_price"))).alias("price_n")))
    agg = (per_batch.groupBy("category_name")
           .agg(F.sum("n").alias("total_shipments"),
                F.sum("sales").cast(MONEY_TYPE).alias("total_sales"),
                F.try_divide(F.sum("qty_sum").cast("double"), F.sum("qty_n")).alias("avg_quantity"),
                F.try_divide(F.sum("price_sum").cast("double"), F.sum("price_n")).alias("avg_price")))
    return _top_sales(agg, k)


def kpi_shares(latest: DataFrame) -> DataFrame:
    """Delivered and delayed shares of the latest batch, in percent to one decimal."""
    def share(c):
        return F.coalesce(round_half_up(safe_pct(F.col(c), F.col("total_shipments")), 1), F.lit(0.0))
    return latest.select("total_shipments", share("delivered").alias("delivered_pct"),
                         share("delayed").alias("delayed_pct"))


def active_carriers(rollup: DataFrame) -> DataFrame:
    """Number of carriers in the carrier report."""
    return rollup.agg(F.count(F.lit(1)).alias("active_carriers"))


def category_sales_share(top: DataFrame, first: int = 6) -> DataFrame:
    """Share of each of the first categories' sales among those categories only.

    The input is at most k rows (a top-k report), so the window over the
    first rows is bounded.
    """
    head = _top_sales(top, first)
    whole = Window.partitionBy()
    total = F.sum("total_sales").over(whole)
    return head.select("category_name", "total_sales",
                       F.when(total != 0, F.try_divide(F.col("total_sales") * 100, total))
                       .cast("double").alias("share_pct"))


def carrier_scorecard(rollup: DataFrame, rate_col: str = "on_time_rate",
                      good_above: float = 80.0) -> DataFrame:
    """Carrier report for display: means to one decimal and a status flag.

    The flag compares the unrounded stored rate with the threshold; the
    stored rate is the late share, so a deployment that wants the flag on
    the punctual share passes another ``rate_col``.
    """
    return rollup.select(
        "carrier_name", "total_shipments", round_half_up(F.col("avg_delivery_days"), 1).alias("avg_delivery_days"),
        round_half_up(F.col("on_time_rate"), 1).alias("on_time_rate"), "delayed_shipments",
        F.when(F.col(rate_col) > F.lit(good_above), F.lit("good")).otherwise(F.lit("warning")).alias("status"),
    ).orderBy(F.col("total_shipments").desc_nulls_last(), F.col("carrier_name").asc())


def top_cities(city_stats: DataFrame, k: int = 10) -> DataFrame:
    """Top k customer cities by shipments, ranked, with whole-unit sales."""
    keys = ["city_name", "state", "country"]
    agg = (city_stats.groupBy(*keys)
           .agg(F.sum("total_shipments").alias("total_shipments"),
                F.sum("total_sales").cast(MONEY_TYPE).alias("total_sales")))
    order = [F.col("total_shipments").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in keys]
    top = agg.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), *keys, "total_shipments", "total_sales",
                      whole_units(F.col("total_sales")).alias("sales_whole")
                      ).orderBy("rank")


def whole_units(sales: Column) -> Column:
    return F.round(sales, 0).cast("bigint")


def hourly_series(hourly: DataFrame) -> DataFrame:
    """Shipments and sales per hour across batches, in time order."""
    return (hourly.groupBy("hour_timestamp")
            .agg(F.sum("shipment_count").alias("shipment_count"),
                 F.sum("total_sales").cast(MONEY_TYPE).alias("total_sales"))
            .orderBy("hour_timestamp"))


def route_rollup(routes: DataFrame) -> DataFrame:
    """Route list: summed shipments and sales, plain mean of batch means."""
    return (routes.groupBy("origin_city", "destination_city")
            .agg(F.sum("shipment_count").alias("shipment_count"),
                 F.sum("total_sales").cast(MONEY_TYPE).alias("total_sales"),
                 F.avg("avg_delivery_days").alias("avg_delivery_days"))
            .orderBy(F.col("shipment_count").desc(), F.col("origin_city").asc(),
                     F.col("destination_city").asc()))


def recent_shipment_columns() -> list[Column | str]:
    """The columns of the recent-shipments report."""
    name = F.when(F.col("customer_fname").isNull() & F.col("customer_lname").isNull(), F.lit(None)) \
        .otherwise(F.concat_ws(" ", "customer_fname", "customer_lname"))
    return ["partition", "offset", "shipment_id", name.alias("customer_name"), "customer_city",
            "shipping_mode", "delivery_status", "late_delivery_risk"]


def recent_shipments(archive: DataFrame, k: int = 10) -> DataFrame:
    """The k most recently archived events, newest first."""
    return (archive.orderBy(F.col("inserted_at").desc(), F.col("offset").desc(), F.col("partition").desc())
            .limit(k)
            .select(*recent_shipment_columns()))


RECENT_DELAYED_COLUMNS = ("partition", "offset", "shipment_id", "customer_name", "customer_city", "delay_days")


def recent_delayed(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The k most recently detected late items, newest first."""
    return (alerts.orderBy(F.col("detected_at").desc(), F.col("offset").desc(), F.col("partition").desc())
            .limit(k)
            .select(*RECENT_DELAYED_COLUMNS))


def shipment_detail(archive: DataFrame, shipment_id) -> DataFrame:
    """All archived events of one shipment id (exact text).

    ``shipment_id`` is a string, or a one-row DataFrame with a
    ``shipment_id`` column (joined, so no value passes through the driver).
    """
    if isinstance(shipment_id, DataFrame):
        wanted = shipment_id.select(F.col("shipment_id").alias("_wanted"))
        return archive.join(F.broadcast(wanted), archive["shipment_id"] == wanted["_wanted"],
                            "left_semi")
    return archive.where(F.col("shipment_id") == F.lit(shipment_id))


def first_shipment_id(archive: DataFrame) -> DataFrame:
    """One-row frame: the shipment id of the archived event with the smallest position."""
    return archive.orderBy("partition", "offset").limit(1).select("shipment_id")


def dashboard_kpis(events: DataFrame) -> DataFrame:
    """Dashboard headline from the events: latest batch totals, shares, carriers.

    One aggregate per (batch, mode) feeds both the per-batch totals and the
    carrier count, so the events are decoded and shuffled once.
    """
    per_mode = (events.groupBy("batch_id", "batch_ts", "shipping_mode")
                .agg(F.count(F.lit(1)).alias("total"), count_where(is_on_time()).alias("delivered"),
                     count_where(is_late()).alias("delayed")))
    per_batch = (per_mode.groupBy("batch_id", "batch_ts")
                 .agg(*[F.sum(c).alias(c) for c in ("total", "delivered", "delayed")]))
    row = F.struct("total", "delivered", "delayed")
    latest = per_batch.agg(F.max_by(row, F.struct("batch_ts", "batch_id")).alias("r"))
    modes = (per_mode.where(F.col("shipping_mode").isNotNull() & (F.length("shipping_mode") <= 100))
             .agg(F.count_distinct("shipping_mode")).scalar())

    def pct(c):
        return F.coalesce(round_half_up(safe_pct(F.col(f"r.{c}"), F.col("r.total")), 1), F.lit(0.0))
    return latest.select(
        F.coalesce(F.col("r.total"), F.lit(0)).cast("bigint").alias("total_shipments"),
        F.coalesce(F.col("r.delivered"), F.lit(0)).cast("bigint").alias("delivered"),
        F.coalesce(F.col("r.delayed"), F.lit(0)).cast("bigint").alias("delayed"),
        pct("delivered").alias("delivered_pct"), pct("delayed").alias("delayed_pct"),
        modes.alias("active_carriers"))


def live_rollup(shipment_stats: DataFrame) -> DataFrame:
    """Headline after each batch: running totals and that batch's on-time rate."""
    base = shipment_stats.select("batch_id", F.col("total_shipments").alias("shipments"),
                                 F.col("delayed").alias("delayed_n"), "on_time_delivery_rate")
    out = running_sums(base, "batch_id", ["shipments", "delayed_n"])
    return out.select("batch_id", F.col("cumulative_shipments").cast("bigint").alias("cumulative_shipments"),
                      F.col("cumulative_delayed_n").cast("bigint").alias("cumulative_delayed"),
                      F.col("on_time_delivery_rate").alias("latest_on_time_delivery_rate")
                      ).orderBy("batch_id")

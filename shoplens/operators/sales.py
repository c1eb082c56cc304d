"""Sales analyses over curated order lines.

``lines`` is a curated lines table (current versions, normalized status,
calendar fields); ``done`` its completed lines. Orders are always counted as
distinct transaction ids, and aov is gmv / orders. Money is summed as decimal
and turned into double only for output, so sums do not depend on partitioning.
Every grouping aggregates partially on the map side, so a hot customer or day
reaches the reducer as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import WEEKDAY_NAMES
from shoplens.functions.counting import count_orders_and_buyers
from shoplens.functions.joins import one_row
from shoplens.functions.numeric import money, pct, ratio
from shoplens.functions.stats import running_sum, share_pct

STATUSES = ["completed", "refunded", "cancelled", "pending"]


def gmv_orders_buyers():
    """gmv (decimal), orders and buyers aggregates."""
    return [
        F.sum("total_amount").alias("gmv_dec"),
        F.countDistinct("transaction_id").alias("orders"),
        F.countDistinct("customer_id").alias("buyers"),
    ]


def _with_status(*names: str) -> dict[str, F.Column]:
    return {s: F.col("status") == s for s in names}


def status_mix_monthly(lines: DataFrame) -> DataFrame:
    """Per month of dated lines: lines per status (zero-filled), completed and non-completed shares."""
    dated = lines.filter(F.col("transaction_ts").isNotNull())
    agg = dated.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES],
    )
    return agg.select(
        "year_month",
        "lines",
        *[F.col(s).cast("bigint").alias(s) for s in STATUSES],
        ratio("completed", "lines").alias("completed_share"),
        (F.lit(1.0) - ratio("completed", "lines")).alias("non_completed_share"),
    )


def status_rates(lines: DataFrame) -> DataFrame:
    """One row: orders and the percents completed, not completed, cancelled and refunded."""
    agg = count_orders_and_buyers(lines, [], {"orders": F.lit(True)} | _with_status("completed", "cancelled", "refunded"))
    return agg.select(
        "orders",
        pct("completed", "orders").alias("completed_pct"),
        pct(F.col("orders") - F.col("completed"), "orders").alias("non_completed_pct"),
        pct("cancelled", "orders").alias("cancelled_pct"),
        pct("refunded", "orders").alias("refunded_pct"),
    )


def monthly_sales(done: DataFrame) -> DataFrame:
    """Per month of done lines: gmv, orders, buyers and aov."""
    agg = count_orders_and_buyers(
        done, ["year_month"], {"orders": F.lit(True)}, {"buyers": F.lit(True)}, {"gmv_dec": F.col("total_amount")})
    return agg.select(
        "year_month",
        money("gmv_dec").alias("gmv"),
        "orders",
        "buyers",
        ratio("gmv_dec", "orders").alias("aov"),
    )


def monthly_seasonality(done: DataFrame) -> DataFrame:
    """gmv per (year, month) of done lines."""
    return done.groupBy("year", "month").agg(money(F.sum("total_amount")).alias("gmv"))


def weekday_sales(done: DataFrame) -> DataFrame:
    """Seven rows Monday to Sunday: gmv, orders, weekend order share, busiest and quietest flags."""
    spark = done.sparkSession
    spine = spark.createDataFrame(list(enumerate(WEEKDAY_NAMES)), "day_of_week int, day_name string")
    agg = done.groupBy("day_of_week").agg(
        F.sum("total_amount").alias("gmv_dec"), F.countDistinct("transaction_id").alias("orders")
    )
    days = spine.join(agg, "day_of_week", "left").select(
        "day_of_week", "day_name", money("gmv_dec").alias("gmv"), "orders"
    )
    all_w = Window.partitionBy()
    weekend = F.sum(F.when(F.col("day_of_week") >= 5, F.col("orders"))).over(all_w)
    busiest = F.row_number().over(Window.orderBy(F.col("gmv").desc_nulls_last(), "day_of_week"))
    quietest = F.row_number().over(Window.orderBy(F.col("gmv").asc_nulls_last(), "day_of_week"))
    return days.select(
        "day_of_week",
        "day_name",
        "gmv",
        "orders",
        pct(F.coalesce(weekend, F.lit(0)), F.sum("orders").over(all_w)).alias("weekend_order_pct"),
        (F.col("gmv").isNotNull() & (busiest == 1)).alias("is_busiest"),
        (F.col("gmv").isNotNull() & (quietest == 1)).alias("is_quietest"),
    )


def yoy_growth(done: DataFrame) -> DataFrame:
    """gmv per (year, month) against the same month of the year before."""
    season = monthly_seasonality(done)
    prior = season.select(
        (F.col("year") + 1).alias("year"), "month", F.col("gmv").alias("prior_gmv")
    )
    return season.join(prior, ["year", "month"], "left").select(
        "year",
        "month",
        "gmv",
        "prior_gmv",
        pct(F.col("gmv") - F.col("prior_gmv"), "prior_gmv").alias("yoy_pct"),
    )


def mom_growth(done: DataFrame) -> DataFrame:
    """gmv per month against the closest earlier month with sales."""
    months = monthly_sales(done).select("year_month", "gmv")
    prev = F.lag("gmv").over(Window.orderBy("year_month"))
    return months.withColumn("prev_gmv", prev).select(
        "year_month",
        "gmv",
        "prev_gmv",
        pct(F.col("gmv") - F.col("prev_gmv"), "prev_gmv").alias("mom_pct"),
    )


def growth_summary(done: DataFrame) -> DataFrame:
    """Mean yoy percent per year, with mean and sample deviation of the mom percents."""
    yoy = (
        yoy_growth(done)
        .filter(F.col("yoy_pct").isNotNull())
        .groupBy("year")
        .agg(F.avg("yoy_pct").alias("mean_yoy_pct"))
    )
    mom = mom_growth(done).agg(
        F.avg("mom_pct").alias("mean_mom_pct"), F.stddev_samp("mom_pct").alias("std_mom_pct")
    )
    return yoy.crossJoin(one_row(mom)).select("year", "mean_yoy_pct", "mean_mom_pct", "std_mom_pct")


def payment_mix(done: DataFrame) -> DataFrame:
    """Per payment method: orders, order share, gmv, aov and rank by aov."""
    total = done.agg(F.countDistinct("transaction_id").alias("all_orders"))
    agg = done.groupBy("payment_method").agg(
        F.countDistinct("transaction_id").alias("orders"), F.sum("total_amount").alias("gmv_dec")
    )
    out = agg.crossJoin(one_row(total)).select(
        "payment_method",
        "orders",
        pct("orders", "all_orders").alias("order_share_pct"),
        money("gmv_dec").alias("gmv"),
        ratio("gmv_dec", "orders").alias("aov"),
    )
    rank = F.row_number().over(
        Window.orderBy(F.col("aov").desc_nulls_last(), F.col("payment_method").asc_nulls_last())
    )
    return out.withColumn("rank", rank)


def pareto(agg: DataFrame, key: str) -> DataFrame:
    """share_pct, cum_share_pct and rank of a small per-key aggregate with ``gmv``.

    The running share is taken by gmv descending, then key ascending (nulls
    last), with a ROWS frame so ties do not merge.
    """
    order = [F.col("gmv").desc(), F.col(key).asc_nulls_last()]
    with_share = agg.withColumn("share_pct", share_pct("gmv"))
    return with_share.withColumns(
        {
            "cum_share_pct": running_sum("share_pct", order),
            "rank": F.row_number().over(Window.orderBy(*order)),
        }
    )


def country_pareto(done: DataFrame, shoppers_current: DataFrame) -> DataFrame:
    """Per current shopper country: sales, shares, running share, rank and top-three share."""
    lines = done.join(shoppers_current.select("customer_id", "country"), "customer_id", "left")
    agg = lines.groupBy("country").agg(*gmv_orders_buyers()).select(
        "country",
        money("gmv_dec").alias("gmv"),
        "orders",
        "buyers",
        ratio("gmv_dec", "orders").alias("aov"),
    )
    out = pareto(agg, "country")
    top = F.max(F.when(F.col("rank") <= 3, F.col("rank"))).over(Window.partitionBy())
    top_share = F.max(F.when(F.col("rank") == top, F.col("cum_share_pct"))).over(Window.partitionBy())
    return out.withColumn("top_three_share_pct", top_share).select(
        "country", "gmv", "orders", "buyers", "aov", "share_pct", "cum_share_pct", "rank",
        "top_three_share_pct",
    )


def discount_comparison(done: DataFrame) -> DataFrame:
    """Discounted against undiscounted lines: orders, gmv, aov, order share and aov gap."""
    agg = done.groupBy((F.col("discount_applied") > 0).alias("discounted")).agg(
        F.countDistinct("transaction_id").alias("orders"), F.sum("total_amount").alias("gmv_dec")
    )
    all_w = Window.partitionBy()
    out = agg.select(
        "discounted",
        "orders",
        money("gmv_dec").alias("gmv"),
        ratio("gmv_dec", "orders").alias("aov"),
    )
    gap = F.max(F.when(F.col("discounted"), F.col("aov"))).over(all_w) - F.max(
        F.when(~F.col("discounted"), F.col("aov"))
    ).over(all_w)
    return out.select(
        "discounted",
        "orders",
        "gmv",
        "aov",
        pct("orders", F.sum("orders").over(all_w)).alias("order_share_pct"),
        gap.alias("aov_gap"),
    )


def discount_trend(done: DataFrame) -> DataFrame:
    """Per month: percent of lines discounted, orders and aov."""
    agg = done.groupBy("year_month").agg(
        F.count_if(F.col("discount_applied") > 0).alias("discounted"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("transaction_id").alias("orders"),
        F.sum("total_amount").alias("gmv_dec"),
    )
    return agg.select(
        "year_month",
        pct("discounted", "lines").alias("discounted_pct"),
        "orders",
        ratio("gmv_dec", "orders").alias("aov"),
    )


def sales_summary(lines: DataFrame) -> DataFrame:
    """Headline figures of completed sales in one row.

    ``lines`` are curated lines with a transaction time.
    """
    done = lines.filter(F.col("status") == "completed")
    months = monthly_sales(done)
    month_stats = months.agg(
        F.count(F.lit(1)).alias("months"),
        F.min_by(F.struct("year_month", "gmv"), F.struct(-F.col("gmv"), F.col("year_month"))).alias("peak"),
        F.min_by(F.struct("year_month", "gmv"), F.struct(F.col("gmv"), F.col("year_month"))).alias("trough"),
    )
    totals = count_orders_and_buyers(
        lines, [], {"all_orders": F.lit(True)} | _with_status("completed", "cancelled", "refunded"),
        sums={"gmv_dec": F.when(F.col("status") == "completed", F.col("total_amount"))},
    ).withColumn("orders", F.col("completed"))
    return totals.crossJoin(month_stats).select(
        money("gmv_dec").alias("gmv"),
        "orders",
        ratio("gmv_dec", "orders").alias("aov"),
        F.col("months").cast("bigint").alias("months"),
        ratio("gmv_dec", "months").alias("mean_monthly_gmv"),
        F.col("peak.year_month").alias("peak_month"),
        F.col("peak.gmv").alias("peak_gmv"),
        F.col("trough.year_month").alias("trough_month"),
        F.col("trough.gmv").alias("trough_gmv"),
        pct("completed", "all_orders").alias("completed_pct"),
        pct("cancelled", "all_orders").alias("cancelled_pct"),
        pct("refunded", "all_orders").alias("refunded_pct"),
    )


def shipping_cost_summary(done: DataFrame, shoppers_current: DataFrame) -> DataFrame:
    """Per shopper country and payment method: completed orders, shipping paid and free-shipping share.

    Shipping is charged per line, so lines are first summed per order (the
    order's customer and payment method are the same on every line); the
    country is attached to orders, not lines, which keeps the join small. An
    order ships free when its lines' shipping sums to zero.
    """
    orders = done.groupBy("transaction_id", "customer_id", "payment_method").agg(
        F.sum("shipping_cost").alias("ship"), F.sum("total_amount").alias("amount")
    )
    placed = orders.join(shoppers_current.select("customer_id", "country"), "customer_id", "left")
    agg = placed.groupBy("country", "payment_method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("ship").alias("ship_dec"),
        F.sum("amount").alias("gmv_dec"),
        F.count_if(F.col("ship") == 0).alias("free_shipping_orders"),
    )
    return agg.select(
        "country",
        "payment_method",
        "orders",
        money("ship_dec").alias("shipping"),
        ratio("ship_dec", "orders").alias("avg_shipping_per_order"),
        "free_shipping_orders",
        pct("free_shipping_orders", "orders").alias("free_shipping_pct"),
        pct("ship_dec", "gmv_dec").alias("shipping_pct_of_gmv"),
    )

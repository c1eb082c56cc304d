"""What moved sales, what a promotion brought, and whom to win back."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.counting import count_orders_and_buyers
from shoplens.functions.joins import one_row
from shoplens.functions.numeric import pct, ratio
from shoplens.functions.stats import global_rank
from shoplens.operators.products import with_product

MONEY = "decimal(18,2)"
CHANGE_DIMENSIONS = ("country", "category", "payment_method")


def _by_dimension(lines: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """Each row once for all sales and once for each of ``dimensions``, as (dimension, value); nulls are kept."""
    groups = [F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("value"))]
    groups += [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions]
    return lines.select(F.explode(F.array(*groups)).alias("_group"), *[c for c in lines.columns if c not in dimensions]).select(
        "_group.*", *[c for c in lines.columns if c not in dimensions])


def with_country_and_category(done: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Completed lines with the buyer's country and the product's category, null where unknown."""
    return with_product(done, products).join(shoppers.select("customer_id", "country"), "customer_id", "left")


def sales_change_drivers(lines: DataFrame) -> DataFrame:
    """Each month's change in gmv, split into the effects of more orders and of larger ones.

    ``lines`` are those of :func:`with_country_and_category`, best stored, as they are
    read once for each dimension. A month is compared with the closest earlier one that has sales. The orders effect values the change
    in orders at the mean order value of both months, the value effect the change in
    order value at their mean number of orders; together they are the whole change.
    A group without orders in one of the months owes all of it to orders.
    """
    # One dimension after the other, so a task holds the ids of its orders once and not once for each of them.
    cells = reduce(DataFrame.unionByName, [
        lines.groupBy("year_month", value.alias("value")).agg(
            F.sum("total_amount").alias("gmv"), F.count_distinct("transaction_id").alias("orders")).withColumn("dimension", F.lit(name))
        for name, value in [("all", F.lit("all")), *((d, F.col(d)) for d in CHANGE_DIMENSIONS)]])
    in_order = Window.orderBy("year_month")
    months = lines.select("year_month").distinct().select(
        "year_month", F.lag("year_month").over(in_order).alias("_before"), F.lead("year_month").over(in_order).alias("_next"))
    # A cell is the new side of its own month's comparison and the old side of the next month's.
    sides = cells.join(months, "year_month").select("dimension", "value", F.explode(F.array(
        F.struct(F.when(F.col("_before").isNotNull(), F.col("year_month")).alias("year_month"), F.lit(True).alias("new")),
        F.struct(F.col("_next").alias("year_month"), F.lit(False).alias("new")))).alias("_side"), "gmv", "orders")

    def total(column: str, new: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_side.new") == new, F.col(column))), F.lit(0))

    pairs = sides.filter("_side.year_month IS NOT NULL").groupBy("dimension", "value", F.col("_side.year_month").alias("year_month")).agg(
        total("gmv", True).cast(MONEY).alias("gmv"), total("gmv", False).cast(MONEY).alias("prev_gmv"),
        total("orders", True).alias("orders"), total("orders", False).alias("prev_orders"))
    value, value_before = ratio("gmv", "orders"), ratio("prev_gmv", "prev_orders")
    change = (F.col("gmv") - F.col("prev_gmv")).cast("double")
    return pairs.select(
        "*", F.coalesce((F.col("orders") - F.col("prev_orders")) * (value + value_before) / 2, change).alias("orders_effect"),
        F.coalesce((value - value_before) * (F.col("orders") + F.col("prev_orders")) / 2, F.lit(0.0)).alias("aov_effect"))


def buyers_won(done: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Customers whose first completed line falls in the period, and whether they bought again after it."""
    end = F.lit(last_day + dt.timedelta(days=1)).cast("timestamp_ntz")
    spans = done.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.min("transaction_ts").alias("_first"), F.max("transaction_ts").alias("_last"))
    return spans.filter((F.col("_first") >= F.lit(first_day).cast("timestamp_ntz")) & (F.col("_first") < end)).select(
        "customer_id", (F.col("_last") >= end).alias("returned"))


def promotion_impact(lines: DataFrame, won: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Sales during a promotion against the equally long periods before and after it, and the buyers it won.

    ``lines`` are those of :func:`with_country_and_category`, ``won`` those of
    :func:`buyers_won`. Percents are null for a group without sales before.
    """
    length = last_day - first_day + dt.timedelta(days=1)
    start, opened, closed, end = (F.lit(day).cast("timestamp_ntz") for day in (
        first_day - length, first_day, first_day + length, first_day + 2 * length))
    ts = F.col("transaction_ts")
    near = lines.filter((ts >= start) & (ts < end)).join(won, "customer_id", "left").select(
        "transaction_id", "customer_id", "total_amount", "country", "category", "returned",
        F.when(ts < opened, "before").when(ts < closed, "during").otherwise("after").alias("period"))
    during = F.col("period") == "during"
    zero = F.lit(0).cast(MONEY)
    counted = count_orders_and_buyers(
        _by_dimension(near, ("category", "country")), ["dimension", "value"], orders={"orders_during": during},
        buyers={"new_buyers": during & F.col("returned").isNotNull(), "returned_buyers": during & F.col("returned")},
        sums={f"gmv_{p}": F.when(F.col("period") == p, F.col("total_amount")).otherwise(zero) for p in ("before", "during", "after")})
    gmv = [F.col(f"gmv_{p}").cast(MONEY).alias(f"gmv_{p}") for p in ("before", "during", "after")]
    return counted.select(
        "dimension", "value", *gmv, "orders_during", pct(F.col("gmv_during") - F.col("gmv_before"), "gmv_before").alias("lift_pct"),
        pct(F.col("gmv_after") - F.col("gmv_before"), "gmv_before").alias("lasting_pct"), "new_buyers", "returned_buyers")


def favourite_category(done: DataFrame, products: DataFrame) -> DataFrame:
    """The category each customer spent most on, the first by name where several tie."""
    spent = with_product(done, products).filter("customer_id IS NOT NULL AND category IS NOT NULL").groupBy(
        "customer_id", "category").agg(F.sum("total_amount").alias("_spent"))
    return spent.groupBy("customer_id").agg(F.min_by("category", F.struct(-F.col("_spent"), "category")).alias("top_category"))


def win_back_list(segments: DataFrame, usual_gap: DataFrame, favourites: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Buyers silent for longer than the usual time between orders, those who spent most first.

    ``segments`` holds the values and segment of every buyer, ``usual_gap`` one row
    with ``median_interval_days``; if that is null, nobody is listed.
    """
    silent = segments.crossJoin(one_row(usual_gap.select("median_interval_days"))).filter("recency > median_interval_days")
    ranked = global_rank(silent.select("customer_id", "recency", "monetary", "segment_name"),
                         [F.col("monetary").desc(), F.col("customer_id").asc()])
    return ranked.join(favourites, "customer_id", "left").join(
        shoppers.select("customer_id", "email_opt_in", "has_app"), "customer_id", "left").select(
        "customer_id", F.col("rank").cast("int").alias("rank"), "recency", "monetary", "segment_name", "top_category",
        "email_opt_in", "has_app")

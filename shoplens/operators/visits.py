"""Visits: runs of a visitor's site events without a long pause, and the funnel they make.

Events are first summed per visitor and clock interval as long as the allowed
pause. Two events in one interval are never further apart than that, so an
interval always lies in one visit, and only the short list of a visitor's
intervals has to be put in order. A crawler with very many events costs no more
than its intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numeric import epoch_seconds, pct, ratio

PAUSE_SECONDS = 30 * 60


def _slice_of(pause: int) -> Column:
    return F.floor(epoch_seconds("event_ts") / pause)


def visit_slices(site_events: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """One row per visitor and clock interval with events, and the number of the visit it lies in."""
    events = site_events.distinct().withColumns({"_slice": _slice_of(pause), "_first": F.struct("event_ts", "event_id")})
    orders = (
        events.filter((F.col("event_type") == "purchase") & F.col("transaction_id").isNotNull())
        .groupBy("transaction_id").agg(F.min_by(F.struct("visitor_id", "_slice"), "_first").alias("_in"))
        .select("_in.*", "transaction_id")
    )
    seen = events.select(
        "visitor_id", "_slice", "event_ts", F.lit(1).alias("_event"),
        (F.col("event_type") == "product_view").cast("int").alias("_view"),
        (F.col("event_type") == "add_to_cart").cast("int").alias("_cart"),
        F.when(F.col("channel").isNotNull(), F.struct("_first", "channel")).alias("_channel"))
    slices = seen.unionByName(orders, allowMissingColumns=True).groupBy("visitor_id", "_slice").agg(
        F.min("event_ts").alias("_start"), F.max("event_ts").alias("_end"), F.sum("_event").alias("_events"),
        F.sum("_view").alias("_views"), F.sum("_cart").alias("_carts"), F.min("_channel").alias("_channel"),
        F.collect_list("transaction_id").alias("_orders"))
    in_order = Window.partitionBy("visitor_id").orderBy("_slice")
    waited = epoch_seconds("_start") - F.lag(epoch_seconds("_end")).over(in_order)
    return slices.withColumn("_new", (waited > pause).cast("int")).withColumn(
        "_visit", F.coalesce(F.sum("_new").over(in_order), F.lit(0)))


def site_visits(site_events: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """One row per visit with its times, event counts, channel and orders.

    A pause of more than ``pause`` seconds ends a visit. Exact copies of an event
    count once. The channel is the first one noted. An order belongs to the visit
    of its earliest purchase event, whoever logs it again.
    """
    return visit_slices(site_events, pause).groupBy("visitor_id", "_visit").agg(
        F.min("_start").alias("visit_start"), F.max("_end").alias("visit_end"), F.sum("_events").alias("events"),
        F.sum("_views").alias("product_views"), F.sum("_carts").alias("cart_additions"),
        F.min("_channel")["channel"].alias("channel"),
        F.sort_array(F.flatten(F.collect_list("_orders"))).alias("transaction_ids")).drop("_visit")


def product_conversion(slices: DataFrame, site_events: DataFrame, done: DataFrame, products: DataFrame,
                       pause: int = PAUSE_SECONDS) -> DataFrame:
    """Visits that viewed, carted and bought each product, with its category and discount.

    ``slices`` are those of :func:`visit_slices` with the same ``pause``. A visit
    counts once per product and step; the steps are counted independently.
    """
    steps = site_events.filter(F.col("product_id").isNotNull() & F.col("event_type").isin("product_view", "add_to_cart")).groupBy(
        "visitor_id", _slice_of(pause).alias("_slice"), "product_id").agg(
        F.max(F.col("event_type") == "product_view").alias("_viewed"), F.max(F.col("event_type") == "add_to_cart").alias("_carted"))
    number = slices.select(F.col("visitor_id").alias("_visitor"), F.col("_slice").alias("_in"), "_visit")
    seen = steps.join(number, F.col("visitor_id").eqNullSafe(F.col("_visitor")) & (F.col("_slice") == F.col("_in"))).select(
        "visitor_id", "_visit", "product_id", "_viewed", "_carted")
    placed = slices.select("visitor_id", "_visit", F.explode("_orders").alias("transaction_id"))
    sold = done.filter("product_id IS NOT NULL").select("transaction_id", "product_id").distinct()
    bought = placed.join(sold, "transaction_id").select("visitor_id", "_visit", "product_id", F.lit(True).alias("_bought"))
    visits = seen.unionByName(bought, allowMissingColumns=True).groupBy("product_id", "visitor_id", "_visit").agg(
        *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("_viewed", "_carted", "_bought")])
    counts = visits.groupBy("product_id").agg(
        F.count_if("_viewed").alias("viewed"), F.count_if("_carted").alias("carted"), F.count_if("_bought").alias("bought"),
        F.count_if(F.col("_carted") & ~F.col("_bought")).alias("abandoned"))
    return counts.join(products.select("product_id", "category", "discount_pct"), "product_id", "left").select(
        "product_id", "category", "discount_pct", "viewed", "carted", "bought", "abandoned",
        pct("carted", "viewed").alias("cart_pct"), pct("bought", "viewed").alias("buy_pct"))


def visit_orders(visits: DataFrame) -> DataFrame:
    """The visit of every order: transaction_id, visitor_id, visit_start, channel and whether the visit used the cart."""
    carted = (F.col("product_views") > 0) & (F.col("cart_additions") > 0)
    return visits.select(F.explode("transaction_ids").alias("transaction_id"), "visitor_id", "visit_start", "channel",
                         carted.alias("carted"))


def visit_funnel(visits: DataFrame, orders: DataFrame, done: DataFrame) -> DataFrame:
    """Nested stages, paid orders and gmv per channel.

    ``orders`` are those of :func:`visit_orders`, ``done`` completed order lines.
    """
    browsed = F.col("product_views") > 0
    carted = browsed & (F.col("cart_additions") > 0)
    stages = visits.groupBy("channel").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(browsed).alias("browsed"), F.count_if(carted).alias("carted"),
        F.count_if(carted & (F.size("transaction_ids") > 0)).alias("ordered"))
    amounts = done.groupBy("transaction_id").agg(F.sum("total_amount").alias("_amount"))
    paid = orders.join(amounts, "transaction_id").groupBy(F.col("channel").alias("_channel")).agg(
        F.count_distinct(F.when(F.col("carted"), F.struct("visitor_id", "visit_start"))).alias("paid"),
        F.count(F.lit(1)).alias("paid_orders"), F.sum("_amount").alias("gmv"))
    joined = stages.join(paid, F.col("channel").eqNullSafe(F.col("_channel")), "left").fillna(0, ["paid", "paid_orders"])
    gmv = F.coalesce("gmv", F.lit(0)).cast("decimal(18,2)")
    return joined.select("channel", "visits", "browsed", "carted", "ordered", "paid", "paid_orders", gmv.alias("gmv"),
                         ratio(gmv, "visits").alias("gmv_per_visit"))

"""Conversion funnel over web sessions and paid orders.

Stages are counted independently, not nested: a bounced session can still
convert, and the last stage counts orders rather than sessions, so its rate
can exceed 100. Rates are left unclamped and each stage carries its unit.
All breakdowns are single-pass ``groupBy`` aggregations with conditional counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.joins import one_row
from shoplens.functions.numeric import pct, ratio, ratio_or_zero, round_half_even
from shoplens.sources.sinks import output_path, write_and_read

STAGES = [
    (1, "sessions", "sessions"),
    (2, "engaged", "sessions"),
    (3, "cart", "sessions"),
    (4, "converted", "sessions"),
    (5, "paid", "orders"),
]


def funnel_overall(sessions: DataFrame, done: DataFrame) -> DataFrame:
    """The five stages with counts, units and percent of first and previous stage."""
    counts = sessions.agg(
        F.count(F.lit(1)).alias("s1"),
        F.count_if(F.col("bounced") == 0).alias("s2"),
        F.count_if(F.col("cart_additions") > 0).alias("s3"),
        F.count_if(F.col("converted") == 1).alias("s4"),
    )
    converters = sessions.filter((F.col("converted") == 1) & F.col("customer_id").isNotNull()).select(
        "customer_id"
    ).distinct()
    # Stored before the join, so Spark can split the orders of a customer with very many.
    converters = write_and_read(converters, output_path(done.sparkSession, "staged", "converters"))
    paid = (
        done.join(converters, "customer_id", "left_semi")
        .agg(F.countDistinct("transaction_id").alias("s5"))
    )
    wide = counts.crossJoin(paid)
    stacked = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(no).alias("stage_no"), F.lit(name).alias("stage"), F.lit(unit).alias("unit"),
                             F.col(f"s{no}").cast("bigint").alias("count"))
                    for no, name, unit in STAGES
                ]
            )
        ).alias("s")
    ).select("s.*")
    w = Window.orderBy("stage_no")
    first = F.first("count").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev = F.lag("count").over(w)
    return stacked.select(
        "stage_no",
        "stage",
        "unit",
        "count",
        round_half_even(pct("count", first)).alias("pct_of_first"),
        F.when(F.col("stage_no") == 1, F.lit(100.0))
        .otherwise(round_half_even(pct("count", prev)))
        .alias("pct_of_previous"),
    )


def funnel_steps(funnel: DataFrame) -> DataFrame:
    """Adjacent stage pairs with the drop in count (may be negative)."""
    w = Window.orderBy("stage_no")
    return funnel.select(
        F.col("stage_no").alias("step"),
        F.lag("stage").over(w).alias("from_stage"),
        F.col("stage").alias("to_stage"),
        (F.lag("count").over(w) - F.col("count")).alias("drop"),
    ).filter(F.col("step") >= 2)


def funnel_largest_drop(funnel: DataFrame) -> DataFrame:
    """The step with the largest drop, the earlier step winning ties."""
    steps = funnel_steps(funnel)
    return (
        steps.orderBy(F.col("drop").desc(), "step").limit(1).select("from_stage", "to_stage", "drop")
    )


def funnel_loss_value(funnel: DataFrame, done: DataFrame) -> DataFrame:
    """Per step: drop, its value at the overall aov and its share of the total loss."""
    aov = done.agg(ratio(F.sum("total_amount"), F.countDistinct("transaction_id")).alias("aov"))
    steps = funnel_steps(funnel).crossJoin(one_row(aov))
    lost = steps.withColumn("lost_value", F.col("drop") * F.col("aov"))
    return lost.select(
        "step",
        "from_stage",
        "to_stage",
        "drop",
        "lost_value",
        round_half_even(
            F.try_divide(F.col("lost_value") * F.lit(100.0), F.sum("lost_value").over(Window.partitionBy())), 1
        ).alias("loss_share_pct"),
    )


def funnel_by_device(sessions: DataFrame) -> DataFrame:
    """Per device: stage counts and step rates, 0 where a denominator is 0."""
    agg = sessions.groupBy("device").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("bounced") == 0).cast("bigint").alias("engaged"),
        F.count_if(F.col("cart_additions") > 0).cast("bigint").alias("cart"),
        F.count_if(F.col("converted") == 1).cast("bigint").alias("converted"),
    )
    return agg.select(
        "device",
        "sessions",
        "engaged",
        "cart",
        "converted",
        ratio_or_zero("engaged", "sessions").alias("engage_rate"),
        ratio_or_zero("cart", "engaged").alias("cart_rate"),
        ratio_or_zero("converted", "cart").alias("buy_rate"),
        ratio_or_zero("converted", "sessions").alias("conversion"),
    )


def funnel_by_channel(sessions: DataFrame) -> DataFrame:
    """Per channel: sessions, traffic share, conversion, cart rate and mean conversion."""
    agg = sessions.groupBy("channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("converted") == 1).alias("conv"),
        F.count_if(F.col("cart_additions") > 0).alias("carts"),
    )
    all_w = Window.partitionBy()
    out = agg.select(
        "channel",
        "sessions",
        pct("sessions", F.sum("sessions").over(all_w)).alias("traffic_share_pct"),
        ratio("conv", "sessions").alias("conversion"),
        ratio("carts", "sessions").alias("cart_rate"),
    )
    return out.withColumn("mean_conversion", F.avg("conversion").over(all_w))


def funnel_by_period(sessions: DataFrame) -> DataFrame:
    """Per month of session start: sessions and conversion, cart and bounce rates."""
    agg = sessions.filter(F.col("year_month").isNotNull()).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("converted") == 1).alias("conv"),
        F.count_if(F.col("cart_additions") > 0).alias("carts"),
        F.count_if(F.col("bounced") == 1).alias("bounces"),
    )
    return agg.select(
        "year_month",
        "sessions",
        ratio("conv", "sessions").alias("conversion"),
        ratio("carts", "sessions").alias("cart_rate"),
        ratio("bounces", "sessions").alias("bounce_rate"),
    )


def conversion_trend(periods: DataFrame) -> DataFrame:
    """Mean conversion of the first floor(n/2) months against the rest (an odd month goes second)."""
    all_w = Window.partitionBy()
    ranked = periods.select(
        "conversion",
        F.row_number().over(Window.orderBy("year_month")).alias("i"),
        F.count(F.lit(1)).over(all_w).alias("n"),
    )
    first = F.col("i") <= F.floor(F.col("n") / 2)
    halves = ranked.agg(
        F.avg(F.when(first, F.col("conversion"))).alias("first_half"),
        F.avg(F.when(~first, F.col("conversion"))).alias("second_half"),
    )
    return halves.select(
        "first_half",
        "second_half",
        F.when(F.col("second_half") > F.col("first_half"), F.lit("up")).otherwise(F.lit("down")).alias("direction"),
        (F.abs(F.col("second_half") - F.col("first_half")) * F.lit(100.0)).alias("gap_points"),
    )

"""Customer analyses: cohorts, repurchase, lifetime value and churn.

Per-customer figures are computed with ``groupBy`` (partial aggregation on the
map side) and joined back, never with windows partitioned by customer: one
reseller account can hold a large share of all lines, and a window would put
all of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.counting import count_orders_and_buyers
from shoplens.functions.joins import one_row
from shoplens.functions.numeric import money, pct, ratio, round_half_even, whole_days
from shoplens.functions.stats import equal_width_histogram, grouped_quantiles, quantile_frame
from shoplens.sources.sinks import output_path, write_and_read


def first_purchase_cohort(done: DataFrame) -> DataFrame:
    """Tag each completed line (with a customer) with the first completed month.

    The cohorts are stored before the join, so Spark can split the lines of a
    customer with very many orders.
    """
    lines = done.filter(F.col("customer_id").isNotNull())
    cohorts = lines.groupBy("customer_id").agg(F.min("year_month").alias("cohort_month"))
    cohorts = write_and_read(cohorts, output_path(done.sparkSession, "staged", "cohorts"))
    return lines.join(cohorts, "customer_id").select(
        "transaction_id",
        "line_no",
        "customer_id",
        "year_month",
        "cohort_month",
        (F.col("year_month") == F.col("cohort_month")).alias("is_new"),
        "total_amount",
    )


def new_vs_returning(done: DataFrame) -> DataFrame:
    """Per month: gmv, orders and buyers with the first-month (new) part of each."""
    tagged = first_purchase_cohort(done)
    new = F.col("is_new")
    agg = count_orders_and_buyers(
        tagged, ["year_month"],
        orders={"orders": F.lit(True), "new_orders": new},
        buyers={"buyers": F.lit(True), "new_buyers": new},
        sums={"gmv_dec": F.col("total_amount"), "new_dec": F.when(new, F.col("total_amount")).otherwise(F.lit(0))},
    )
    return agg.select(
        "year_month",
        money("gmv_dec").alias("gmv"),
        money("new_dec").alias("new_gmv"),
        money(F.col("gmv_dec") - F.col("new_dec")).alias("returning_gmv"),
        pct("new_dec", "gmv_dec").alias("new_gmv_pct"),
        "orders",
        "buyers",
        "new_orders",
        "new_buyers",
    )


def new_customer_summary(done: DataFrame) -> DataFrame:
    """One row of unweighted means over the months of new_vs_returning."""
    return new_vs_returning(done).agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("new_gmv_pct").alias("mean_new_gmv_pct"),
        F.avg("new_buyers").alias("mean_new_buyers"),
        F.avg("buyers").alias("mean_buyers"),
    )


def _month_start(ym) -> F.Column:
    return F.to_date(F.concat(ym, F.lit("-01")))


def cohort_retention(done: DataFrame, max_period: int = 12, period: str = "days30") -> DataFrame:
    """Active share of each first-purchase cohort per period after its first month.

    With ``period="days30"`` a period is the days between the month starts
    floor-divided by 30, so two calendar months can share a period; with
    ``"calendar"`` it is the month difference.
    """
    active_months = (
        done.filter(F.col("customer_id").isNotNull()).select("customer_id", "year_month").distinct()
    )
    cohorts = active_months.groupBy("customer_id").agg(F.min("year_month").alias("cohort_month"))
    tagged = active_months.join(cohorts, "customer_id")
    start, cur = _month_start(F.col("cohort_month")), _month_start(F.col("year_month"))
    if period == "days30":
        p = F.floor(F.datediff(cur, start) / F.lit(30)).cast("int")
    elif period == "calendar":
        p = (F.months_between(cur, start)).cast("int")
    else:
        raise ValueError(f"unknown period {period!r}")
    tagged = tagged.withColumn("period", p)
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        tagged.filter(F.col("period") <= max_period)
        .groupBy("cohort_month", "period")
        .agg(F.countDistinct("customer_id").alias("active"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "period",
        "active",
        "cohort_size",
        pct("active", "cohort_size").alias("retention_pct"),
    )


def retention_summary(retention: DataFrame, periods=(1, 3, 6)) -> DataFrame:
    """Mean retention over the cohorts that reach each of ``periods``."""
    spark = retention.sparkSession
    spine = spark.createDataFrame([(p,) for p in periods], "period int")
    agg = retention.groupBy("period").agg(
        F.avg("retention_pct").alias("mean_retention_pct"), F.count(F.lit(1)).alias("cohorts")
    )
    return spine.join(agg, "period", "left").select(
        "period", "mean_retention_pct", F.coalesce("cohorts", F.lit(0)).cast("bigint").alias("cohorts")
    )


def retention_by_group(done: DataFrame, sessions: DataFrame, shoppers_current: DataFrame, periods=(1, 3, 6)) -> DataFrame:
    """Buyers, repeat buyers, retention and gmv per buyer, by first channel and by segment.

    The first channel is that of the customer's earliest session, also if it
    follows the first purchase. Buyers without one, or without a segment, are a
    group of their own. Periods are the 30-day ones of :func:`cohort_retention`.
    """
    per_buyer = done.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.countDistinct("transaction_id").alias("orders"), F.sum("total_amount").alias("spend"),
        F.collect_set("year_month").alias("months"))
    first = _month_start(F.array_min("months"))

    def active(period: int) -> Column:
        return F.exists("months", lambda m: F.floor(F.datediff(_month_start(m), first) / F.lit(30)) == period)

    channels = sessions.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min_by("channel", F.struct("session_start", "session_id")).alias("first_channel"))
    buyers = per_buyer.select("customer_id", "spend", (F.col("orders") > 1).cast("int").alias("repeat"),
                              *[active(p).cast("int").alias(f"active_{p}") for p in periods])
    known = buyers.join(channels, "customer_id", "left").join(
        shoppers_current.select("customer_id", "segment"), "customer_id", "left")
    groups = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in ("first_channel", "segment")])
    return known.select("*", F.inline(groups)).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("buyers"), (F.avg("repeat") * 100).alias("repeat_pct"),
        *[(F.avg(f"active_{p}") * 100).alias(f"retained_{p}") for p in periods],
        ratio(F.sum("spend"), F.count(F.lit(1))).alias("gmv_per_buyer"))


def repurchase_intervals(done: DataFrame) -> DataFrame:
    """Per buyer: orders, first and last order, spend and mean whole-day gap."""
    agg = (
        done.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.countDistinct("transaction_id").alias("orders"),
            F.min("transaction_ts").alias("first_order"),
            F.max("transaction_ts").alias("last_order"),
            F.sum("total_amount").alias("spend_dec"),
        )
    )
    return agg.select(
        "customer_id",
        "orders",
        "first_order",
        "last_order",
        money("spend_dec").alias("spend"),
        F.when(
            F.col("orders") > 1,
            ratio(whole_days("first_order", "last_order"), F.col("orders") - 1),
        ).alias("mean_interval_days"),
    )


def repurchase_summary(buyers: DataFrame) -> DataFrame:
    """One row: buyers with one order and with more, and the median and mean of the latter's own mean gaps."""
    counts = buyers.agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("orders") == 1).alias("one_time_buyers"),
        F.count_if(F.col("orders") > 1).alias("repeat_buyers"), F.avg("orders").alias("mean_orders"),
        F.avg("mean_interval_days").alias("mean_interval_days"))
    gaps = buyers.filter("mean_interval_days IS NOT NULL").select("mean_interval_days")
    median = quantile_frame(gaps, {"median_interval_days": ("mean_interval_days", 0.5)})
    return counts.crossJoin(one_row(median)).select(
        "buyers", "one_time_buyers", "repeat_buyers", pct("one_time_buyers", "buyers").alias("one_time_pct"),
        pct("repeat_buyers", "buyers").alias("repeat_pct"), "mean_orders", "median_interval_days", "mean_interval_days")


def order_count_distribution(done: DataFrame, max_orders: int = 20) -> DataFrame:
    """Buyers per completed-order count, up to ``max_orders``."""
    per_customer = (
        done.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.countDistinct("transaction_id").alias("orders"))
    )
    return (
        per_customer.filter(F.col("orders").between(1, max_orders))
        .groupBy("orders")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def repurchase_headline(shoppers: DataFrame, done: DataFrame, sessions: DataFrame) -> DataFrame:
    """Registered, buying and browsing customers with one-time and repeat buyers."""
    registered = shoppers.agg(F.countDistinct("customer_id").alias("registered"))
    per_buyer = (
        done.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.countDistinct("transaction_id").alias("orders"))
    )
    buyers = per_buyer.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("orders") == 1).alias("one_time_buyers"),
        F.count_if(F.col("orders") > 1).alias("repeat_buyers"),
        F.avg("orders").alias("mean_orders"),
    )
    browsers = sessions.agg(F.countDistinct("customer_id").alias("browsers"))
    return registered.crossJoin(buyers).crossJoin(browsers).select(
        "registered",
        "buyers",
        "browsers",
        F.col("one_time_buyers").cast("bigint").alias("one_time_buyers"),
        F.col("repeat_buyers").cast("bigint").alias("repeat_buyers"),
        pct("repeat_buyers", "buyers").alias("repeat_pct"),
        "mean_orders",
    )


def customer_coverage(shoppers: DataFrame, done: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row: registered, buying and browsing customers and their overlaps."""
    reg = shoppers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    buy = done.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    brw = sessions.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    flags = (
        reg.withColumn("r", F.lit(1))
        .join(buy.withColumn("b", F.lit(1)), "customer_id", "full")
        .join(brw.withColumn("w", F.lit(1)), "customer_id", "full")
    )
    r, b, w = (F.col(c).isNotNull() for c in ("r", "b", "w"))
    return flags.agg(
        F.count_if(r).alias("registered"),
        F.count_if(b).alias("buyers"),
        F.count_if(w).alias("browsers"),
        F.count_if(b & r).alias("buyers_registered"),
        F.count_if(w & r).alias("browsers_registered"),
        F.count_if(b & w).alias("buying_browsers"),
    ).select(*[F.col(c).cast("bigint") for c in (
        "registered", "buyers", "browsers", "buyers_registered", "browsers_registered", "buying_browsers"
    )])


def ltv_distribution(shoppers_current: DataFrame, cap_q: float = 0.95, bins: int = 50) -> DataFrame:
    """Histogram of lifetime value capped at its ``cap_q`` quantile; mean and median uncapped."""
    ltv = shoppers_current.select(money("lifetime_value").alias("ltv")).filter(F.col("ltv").isNotNull())
    stats = quantile_frame(ltv, {"cap": ("ltv", cap_q), "median": ("ltv", 0.5)}).crossJoin(
        ltv.agg(F.avg("ltv").alias("mean"))
    ).select("cap", "mean", "median")
    capped = ltv.crossJoin(one_row(stats.select("cap"))).select(F.least("ltv", "cap").alias("ltv"))
    hist = equal_width_histogram(capped, "ltv", bins)
    return hist.crossJoin(one_row(stats)).select("bin", "lower", "upper", "n", "cap", "mean", "median")


def ltv_by_segment(shoppers_current: DataFrame) -> DataFrame:
    """Per segment: shoppers and mean and median lifetime value."""
    return grouped_quantiles(
        shoppers_current,
        ["segment"],
        "lifetime_value",
        {"median_ltv": 0.5},
        [F.count(F.lit(1)).alias("shoppers"), F.avg(money("lifetime_value")).alias("mean_ltv")],
    )


def ltv_concentration(shoppers_current: DataFrame, q: float = 0.9) -> DataFrame:
    """The q-quantile of lifetime value, shoppers at or above it and their share of value."""
    ltv = shoppers_current.select(F.col("lifetime_value").alias("ltv"))
    p = quantile_frame(ltv, {"p90": ("ltv", q)})
    flagged = ltv.crossJoin(one_row(p))
    top = F.col("ltv").cast("double") >= F.col("p90")
    return flagged.groupBy("p90").agg(
        F.count_if(top).cast("bigint").alias("top_shoppers"),
        pct(F.sum(F.when(top, F.col("ltv")).otherwise(F.lit(0))), F.sum("ltv")).alias("top_share_pct"),
    )


def churn_profile(shoppers_current: DataFrame) -> DataFrame:
    """Per churn flag: shoppers and two-decimal means of age, value, opt-in and app use."""
    return shoppers_current.groupBy("is_churned").agg(
        F.count(F.lit(1)).alias("shoppers"),
        round_half_even(F.avg("age")).alias("mean_age"),
        round_half_even(F.avg(money("lifetime_value"))).alias("mean_ltv"),
        round_half_even(F.avg("email_opt_in")).alias("email_opt_in_rate"),
        round_half_even(F.avg("has_app")).alias("has_app_rate"),
    )


def churn_rates(shoppers_current: DataFrame, dims=("country", "segment")) -> DataFrame:
    """Mean churn by each dimension and overall, in one pass with grouping sets."""
    cols = list(dims)
    grouped = shoppers_current.groupingSets(
        [[c] for c in cols] + [[]], *cols
    ).agg(
        F.grouping_id(*cols).alias("gid"),
        F.count(F.lit(1)).alias("shoppers"),
        F.avg("is_churned").alias("churn_rate"),
    )
    n = len(cols)
    dim_expr = F.lit("overall")
    value_expr = F.lit(None).cast("string")
    for i, c in enumerate(cols):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        dim_expr = F.when(F.col("gid") == gid, F.lit(c)).otherwise(dim_expr)
        value_expr = F.when(F.col("gid") == gid, F.col(c).cast("string")).otherwise(value_expr)
    out = grouped.select(dim_expr.alias("dimension"), value_expr.alias("value"), "shoppers", "churn_rate")
    rank = F.row_number().over(
        Window.partitionBy("dimension").orderBy(F.col("churn_rate").desc_nulls_last(), F.col("value").asc_nulls_last())
    )
    return out.withColumn("rank", rank)


def cohort_revenue_retention(done: DataFrame, max_period: int = 12) -> DataFrame:
    """Completed gmv of each first-purchase cohort per 30-day period, as a percent of its first period.

    Periods are counted as in :func:`cohort_retention`. The lines are reduced
    to (customer, month) spend first, so the join to the cohort table carries
    one row per customer and month rather than one per line.
    """
    spend = (
        done.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "year_month")
        .agg(F.sum("total_amount").alias("spend"))
    )
    cohorts = spend.groupBy("customer_id").agg(F.min("year_month").alias("cohort_month"))
    start, cur = _month_start(F.col("cohort_month")), _month_start(F.col("year_month"))
    tagged = spend.join(cohorts, "customer_id").withColumn(
        "period", F.floor(F.datediff(cur, start) / F.lit(30)).cast("int")
    )
    per = (
        tagged.filter(F.col("period") <= max_period)
        .groupBy("cohort_month", "period")
        .agg(F.sum("spend").alias("gmv_dec"))
    )
    base = per.filter(F.col("period") == 0).select("cohort_month", F.col("gmv_dec").alias("base_dec"))
    return per.join(base, "cohort_month").select(
        "cohort_month",
        "period",
        money("gmv_dec").alias("gmv"),
        money("base_dec").alias("base_gmv"),
        pct("gmv_dec", "base_dec").alias("revenue_retention_pct"),
    )

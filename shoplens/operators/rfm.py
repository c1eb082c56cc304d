"""RFM segmentation: recency, frequency and monetary value per buyer.

Per-buyer values come from one ``groupBy`` over completed lines. Quintile
edges are computed once over all buyers and broadcast as a one-row frame, so
scoring is a narrow projection with no second shuffle. Segments are an
ordered rule chain over the three scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.joins import one_row
from shoplens.functions.numeric import money, pct, ratio, round_half_even, whole_days
from shoplens.functions.stats import quantile_frame

QUINTILES = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]


def rfm_values(done: DataFrame, shoppers_current: DataFrame, now: Column | None = None) -> DataFrame:
    """Recency (whole days to now, at least 1), frequency (orders) and monetary (gmv) per buyer.

    ``now`` defaults to the latest completed transaction time plus one day.
    """
    lines = done.filter(F.col("customer_id").isNotNull() & F.col("transaction_ts").isNotNull())
    per = lines.groupBy("customer_id").agg(
        F.max("transaction_ts").alias("last_ts"),
        F.countDistinct("transaction_id").alias("frequency"),
        F.sum("total_amount").alias("monetary_dec"),
    )
    if now is None:
        ref = lines.agg((F.max("transaction_ts") + F.expr("INTERVAL 1 DAY")).alias("now"))
    else:
        ref = per.sparkSession.range(1).select(now.alias("now"))
    dims = shoppers_current.select("customer_id", "segment", "country", "is_churned", "lifetime_value")
    return (
        per.crossJoin(one_row(ref))
        .join(dims, "customer_id", "left")
        .select(
            "customer_id",
            F.greatest(whole_days("last_ts", "now"), F.lit(1)).alias("recency"),
            "frequency",
            money("monetary_dec").alias("monetary"),
            "segment",
            "country",
            "is_churned",
            money("lifetime_value").alias("lifetime_value"),
        )
    )


def quintile_edges(values: DataFrame, cols=("recency", "frequency", "monetary")) -> DataFrame:
    """One row with the 0-100th percentile edges (step 20) of each column as arrays."""
    return quantile_frame(values, {f"{c}_edges": (c, QUINTILES) for c in cols})


def quintile_score(value: Column, edges: Column) -> Column:
    """Score 1-5: right-closed quintile bins, or five equal-width bins when edges tie.

    With six distinct edges the score is 1 plus the inner edges strictly below
    the value. Otherwise the same rule runs on equal-width edges over
    [min, max]; a constant column scores 3.
    """
    v = value.cast("double")
    lo, hi = F.element_at(edges, 1), F.element_at(edges, 6)
    inner_q = F.slice(edges, 2, 4)
    step = (hi - lo) / F.lit(5.0)
    inner_w = F.array(*[lo + F.lit(float(k)) * step for k in range(1, 5)])

    def below(arr):
        return F.size(F.filter(arr, lambda e: e < v))

    return (
        F.when(F.size(F.array_distinct(edges)) == 6, F.lit(1) + below(inner_q))
        .when(lo == hi, F.lit(3))
        .otherwise(F.lit(1) + below(inner_w))
        .cast("int")
    )


def rfm_scores(values: DataFrame) -> DataFrame:
    """Quintile scores r (reversed recency), f and m per buyer, and their sum."""
    edges = quintile_edges(values)
    scored = values.crossJoin(one_row(edges)).select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        (F.lit(6) - quintile_score(F.col("recency"), F.col("recency_edges"))).alias("r"),
        quintile_score(F.col("frequency"), F.col("frequency_edges")).alias("f"),
        quintile_score(F.col("monetary"), F.col("monetary_edges")).alias("m"),
    )
    return scored.withColumn("rfm_sum", F.col("r") + F.col("f") + F.col("m"))


# Ordered segment rules: (name, r, f, m) where each bound is (">=" | "<=", value) or None.
SEGMENT_RULES = [
    ("champion", (">=", 4), (">=", 4), (">=", 4)),
    ("loyal", (">=", 4), (">=", 3), (">=", 3)),
    ("high_spend_new", (">=", 4), ("<=", 2), (">=", 4)),
    ("new", (">=", 4), ("<=", 2), ("<=", 3)),
    ("promising", (">=", 3), (">=", 3), (">=", 3)),
    ("high_value_win_back", ("<=", 2), (">=", 4), (">=", 4)),
    ("at_risk", ("<=", 2), (">=", 3), (">=", 3)),
    ("about_to_lapse", ("<=", 2), (">=", 2), (">=", 2)),
    ("one_time_big_spender", ("<=", 2), ("<=", 1), (">=", 3)),
    ("lost", ("<=", 2), ("<=", 1), ("<=", 2)),
]
DEFAULT_SEGMENT = "general"
SEGMENT_NAMES = [rule[0] for rule in SEGMENT_RULES] + [DEFAULT_SEGMENT]


def _bound(c: str, b) -> Column:
    op, v = b
    return F.col(c) >= v if op == ">=" else F.col(c) <= v


def segment_name() -> Column:
    """The ordered rule chain over r, f and m as one CASE expression."""
    expr = None
    for name, rb, fb, mb in SEGMENT_RULES:
        cond = _bound("r", rb) & _bound("f", fb) & _bound("m", mb)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_SEGMENT))


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Scores with the segment name of the first matching rule."""
    return scores.withColumn("segment_name", segment_name())


def rfm_score_distribution(scores: DataFrame) -> DataFrame:
    """Buyers per (measure, score)."""
    long = scores.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("score")) for m in ("r", "f", "m")])
        ).alias("s")
    ).select("s.*")
    return long.groupBy("measure", "score").agg(F.count(F.lit(1)).alias("customers"))


def rfm_segment_profile(segments: DataFrame, values: DataFrame) -> DataFrame:
    """Per segment: size and percent, mean values, gmv and percent, churn rate, rank."""
    joined = segments.select("customer_id", "segment_name").join(
        values.select("customer_id", "recency", "frequency", "monetary", "is_churned"), "customer_id"
    )
    agg = joined.groupBy("segment_name").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"),
        F.avg("monetary").alias("mean_monetary"),
        F.sum("monetary").alias("gmv"),
        F.avg("is_churned").alias("churn_rate"),
    )
    all_w = Window.partitionBy()
    out = agg.select(
        "segment_name",
        "customers",
        pct("customers", F.sum("customers").over(all_w)).alias("customer_pct"),
        "mean_recency",
        "mean_frequency",
        "mean_monetary",
        "gmv",
        pct("gmv", F.sum("gmv").over(all_w)).alias("gmv_pct"),
        "churn_rate",
    )
    return out.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("customers").desc(), "segment_name"))
    )


def rfm_priority(profile: DataFrame) -> DataFrame:
    """Segments ranked by 0.5 gmv share + 0.3 churn percent - 0.2 customer share."""
    score = (
        F.lit(0.5) * F.col("gmv_pct")
        + F.lit(0.3) * (F.lit(100.0) * F.coalesce(F.col("churn_rate"), F.lit(0.0)))
        - F.lit(0.2) * F.col("customer_pct")
    )
    out = profile.select("segment_name", score.alias("priority_score"))
    return out.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("priority_score").desc(), "segment_name"))
    )


# Marketing playbook per segment: strategy, contact cadence, offer, action, KPI.
PLAYBOOK = [
    ("champion", "Reward and retain", "Weekly", "Early access and loyalty perks",
     "Invite to VIP programme and ask for referrals", "Repeat purchase rate"),
    ("loyal", "Deepen the relationship", "Every two weeks", "Tiered loyalty points",
     "Cross-sell complementary categories", "Orders per customer"),
    ("high_spend_new", "Turn a big first order into a habit", "Weekly for the first month",
     "Premium onboarding bundle", "Personal welcome and tailored recommendations", "Second-order rate"),
    ("new", "Onboard and educate", "Weekly for the first month", "Second-order discount",
     "Welcome series with bestsellers", "Second-order rate"),
    ("promising", "Grow frequency", "Every two weeks", "Limited-time bundle offers",
     "Recommend products based on past orders", "Purchase frequency"),
    ("high_value_win_back", "Win back valuable customers", "Weekly until reactivated",
     "Strong personal incentive", "Personal outreach with a tailored offer", "Reactivation rate"),
    ("at_risk", "Re-engage before they lapse", "Weekly", "Time-limited discount",
     "Reminder campaign with favourite categories", "Reactivation rate"),
    ("about_to_lapse", "Revive interest", "Every two weeks", "Small discount or free shipping",
     "Survey and show new arrivals", "Click-through rate"),
    ("one_time_big_spender", "Convert to repeat buyer", "Monthly", "Offer on related premium items",
     "Showcase items related to the first order", "Second-order rate"),
    ("lost", "Low-cost reactivation", "Quarterly", "Deep discount on bestsellers",
     "Last-chance campaign, then suppress", "Reactivation rate"),
    ("general", "Nurture", "Monthly", "Seasonal promotions",
     "Newsletter with popular products", "Engagement rate"),
]


def playbook_table(spark) -> DataFrame:
    """The eleven-row playbook lookup as a DataFrame."""
    return spark.createDataFrame(
        PLAYBOOK, "segment_name string, strategy string, cadence string, offer string, action string, kpi string"
    )


def rfm_playbook(profile: DataFrame) -> DataFrame:
    """Playbook text for each segment present in a profile."""
    book = F.broadcast(playbook_table(profile.sparkSession))
    return profile.select("segment_name", "customers").join(book, "segment_name", "left").select(
        "segment_name", "customers", "strategy", "cadence", "offer", "action", "kpi"
    )

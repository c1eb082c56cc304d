"""Buyer features and repurchase labels for the repurchase model.

One ``groupBy`` per source (completed lines, sessions) gives one row per
customer; the shopper attributes and category codes are attached with joins.
``as_of`` limits the features to lines at or before a time, so a model can be
trained without seeing the period its label comes from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.joins import one_row
from shoplens.functions.numeric import epoch_seconds, from_epoch_seconds, money, ratio, whole_days
from shoplens.functions.stats import quantile_agg, quantile_frame

TRANSACTION_FEATURES = [
    "orders", "spend", "aov", "units", "discount_rate", "products", "categories", "days_active",
    "recency_days", "order_rate",
]
SESSION_FEATURES = [
    "sessions", "mean_duration", "mean_pages", "bounce_rate", "conversion_rate", "cart_rate",
    "mobile_rate", "organic_rate",
]
SHOPPER_FEATURES = ["age", "email_opt_in", "has_app", "lifetime_value"]
CODED = ["gender", "country", "segment"]
FEATURES = TRANSACTION_FEATURES + SESSION_FEATURES + SHOPPER_FEATURES + [f"{c}_code" for c in CODED]


def buyer_lines(done: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Done lines with a customer and a time, optionally up to ``as_of``."""
    lines = done.filter(F.col("customer_id").isNotNull() & F.col("transaction_ts").isNotNull())
    if as_of is not None:
        lines = lines.filter(F.col("transaction_ts") <= as_of)
    return lines


def transaction_features(done: DataFrame, products_clean: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Ten purchase features per buyer; ``as_of`` ignores later lines and measures recency to it."""
    lines = buyer_lines(done, as_of)
    cats = products_clean.select("product_id", "category")
    lines = lines.join(cats, "product_id", "left")
    if as_of is None:
        ref = lines.agg((F.max("transaction_ts") + F.expr("INTERVAL 1 DAY")).alias("now"))
    else:
        ref = lines.sparkSession.range(1).select(as_of.alias("now"))
    per = lines.groupBy("customer_id").agg(
        F.countDistinct("transaction_id").alias("orders"),
        F.sum("total_amount").alias("spend_dec"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.avg((F.col("discount_applied") > 0).cast("double")).alias("discount_rate"),
        F.countDistinct("product_id").alias("products"),
        F.countDistinct("category").alias("categories"),
        F.min("transaction_ts").alias("first_ts"),
        F.max("transaction_ts").alias("last_ts"),
    )
    days_active = whole_days("first_ts", "last_ts")
    return per.crossJoin(one_row(ref)).select(
        "customer_id",
        "orders",
        money("spend_dec").alias("spend"),
        ratio("spend_dec", "orders").alias("aov"),
        "units",
        "discount_rate",
        "products",
        "categories",
        days_active.alias("days_active"),
        whole_days("last_ts", "now").alias("recency_days"),
        ratio("orders", F.greatest(days_active, F.lit(1))).alias("order_rate"),
    )


def session_features(sessions: DataFrame) -> DataFrame:
    """Per customer over deduplicated sessions with normalized device."""
    s = sessions.filter(F.col("customer_id").isNotNull())

    def frac(cond):
        return F.avg(F.coalesce(cond, F.lit(False)).cast("double"))

    return s.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("duration_seconds").alias("mean_duration"),
        F.avg("pages_viewed").alias("mean_pages"),
        frac(F.col("bounced") == 1).alias("bounce_rate"),
        frac(F.col("converted") == 1).alias("conversion_rate"),
        frac(F.col("cart_additions") > 0).alias("cart_rate"),
        frac(F.col("device") == "mobile").alias("mobile_rate"),
        frac(F.col("channel") == "organic").alias("organic_rate"),
    )


def category_codes(df: DataFrame, col: str) -> DataFrame:
    """0..k-1 for the distinct non-null values of ``col``, in ascending order."""
    values = df.select(col).filter(F.col(col).isNotNull()).distinct()
    return values.withColumn(f"{col}_code", (F.row_number().over(Window.orderBy(col)) - 1).cast("int"))


def feature_matrix(tx_features: DataFrame, sess_features: DataFrame, shoppers_current: DataFrame) -> DataFrame:
    """Purchase and session features (0 without sessions) with shopper attributes and codes."""
    fm = tx_features.join(sess_features, "customer_id", "left").fillna(0, subset=SESSION_FEATURES)
    attrs = shoppers_current.select(
        "customer_id", "age", "email_opt_in", "has_app", money("lifetime_value").alias("lifetime_value"), *CODED
    )
    fm = fm.join(attrs, "customer_id", "left")
    # Codes are ranked over the buyers' attribute values only: a semi-join of
    # the shopper attributes to the buyer ids, much narrower than the matrix.
    buyer_attrs = attrs.join(tx_features.select("customer_id"), "customer_id", "left_semi")
    for c in CODED:
        fm = fm.join(category_codes(buyer_attrs, c), c, "left")
    return fm.select("customer_id", *FEATURES)


def repurchase_labels(done: DataFrame, q: float = 0.8, accuracy: int | None = None) -> DataFrame:
    """Label 1 for buyers with a completed line strictly after the q-quantile of line times."""
    lines = buyer_lines(done).withColumn("ep", epoch_seconds("transaction_ts"))
    if accuracy is None:
        cut = quantile_frame(lines, {"cut_ep": ("ep", q)})
    else:
        cut = lines.agg(quantile_agg("ep", q, accuracy).alias("cut_ep"))
    per = lines.crossJoin(one_row(cut)).groupBy("customer_id").agg(
        F.max((F.col("ep") > F.col("cut_ep")).cast("int")).alias("label"),
        F.first("cut_ep").alias("cut_ep"),
    )
    share = per.agg(F.avg("label").alias("positive_share"))
    return per.crossJoin(one_row(share)).select(
        "customer_id", "label", from_epoch_seconds(F.col("cut_ep")).alias("cutoff"), "positive_share"
    )


def _finite(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def model_inputs(features: DataFrame, labels: DataFrame, cols=FEATURES, held_out: str | None = None) -> DataFrame:
    """Median-impute non-finite values and standardize with the population deviation.

    Returns customer_id, label and the scaled features as an array in ``cols`` order.
    Rows where the flag ``held_out`` of ``labels`` is set are scaled like the
    others, but have no part in the medians, means and deviations.
    """
    kept = ["customer_id", "label", *([held_out] if held_out else [])]
    taught = ~F.col(held_out) if held_out else F.lit(True)
    data = features.join(labels.select(*kept), "customer_id")
    finite = data.select(*kept, *[_finite(c).alias(c) for c in cols])
    medians = quantile_frame(finite.filter(taught), {c: (c, 0.5) for c in cols})
    filled = finite.crossJoin(one_row(medians.select(*[F.col(c).alias(f"med_{c}") for c in cols]))).select(
        *kept, *[F.coalesce(F.col(c), F.col(f"med_{c}")).alias(c) for c in cols]
    )
    moments = filled.filter(taught).agg(
        *[F.avg(c).alias(f"mu_{c}") for c in cols], *[F.stddev_pop(c).alias(f"sd_{c}") for c in cols]
    )
    scaled = [
        F.when(F.col(f"sd_{c}") > 0, (F.col(c) - F.col(f"mu_{c}")) / F.col(f"sd_{c}")).otherwise(F.lit(0.0))
        for c in cols
    ]
    return filled.crossJoin(one_row(moments)).select(*kept, F.array(*scaled).alias("features"))


def stratified_split(labels: DataFrame, test: float = 0.2, seed: int = 42, buckets_bits: int = 16) -> DataFrame:
    """Repeatable split with round(test * n) test buyers in each label class.

    Buyers are ordered by a seeded hash of their id; the first k of each class
    go to test. The k-th hash is found without a global sort: hashes are
    counted in 2^bits buckets (a small table), the bucket that holds the k-th
    is located with a running sum, and only rows inside that bucket are
    ranked. Hash buckets are uniform, so no task gets a large share.
    """
    h = F.xxhash64(F.lit(seed), F.col("customer_id"))
    shift = 64 - buckets_bits
    hashed = labels.select("customer_id", "label", h.alias("h"), F.shiftright(h, shift).alias("b"))
    per_bucket = hashed.groupBy("label", "b").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("label").orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_bucket.groupBy("label").agg(F.sum("n").alias("class_n"))
    cum = per_bucket.withColumn("cum", F.sum("n").over(w)).join(totals, "label").withColumn(
        "k", F.round(F.col("class_n") * F.lit(float(test))).cast("bigint")
    ).withColumn("before", F.col("cum") - F.col("n"))
    # Per bucket: how many of its rows (in hash order) go to test.
    take = cum.select(
        "label", "b", F.greatest(F.least(F.col("k") - F.col("before"), F.col("n")), F.lit(0)).alias("take")
    )
    rn = F.row_number().over(Window.partitionBy("label", "b").orderBy("h", "customer_id"))
    ranked = hashed.join(take, ["label", "b"]).withColumn("rn", rn)
    return ranked.select("customer_id", "label", (F.col("rn") <= F.col("take")).alias("is_test"))


def feature_response(features: DataFrame, labels: DataFrame, names=("orders", "recency_days", "spend"),
                     max_values: int = 10) -> DataFrame:
    """Repurchase rate by bucket of each feature.

    A feature with more than ``max_values`` distinct values is cut at its
    deciles (equal edges merged), right-closed with the minimum in the first
    bucket; otherwise each value is its own bucket. Edges and distinct counts
    come from one aggregation per feature; the bucketing itself is a narrow
    projection.
    """
    from functools import reduce

    data = features.join(labels.select("customer_id", "label"), "customer_id")
    overall = data.agg((F.avg("label") * F.lit(100.0)).alias("overall_pct"))
    parts = []
    deciles = [i / 10 for i in range(11)]
    for name in names:
        x = F.col(name).cast("double")
        vals = data.select(x.alias("x"), "label").filter(F.col("x").isNotNull())
        stats = vals.agg(F.countDistinct("x").alias("nd")).crossJoin(
            quantile_frame(vals, {"edges": ("x", deciles)}).select(F.array_distinct("edges").alias("edges"))
        )
        j = vals.crossJoin(one_row(stats))
        inner = F.slice(F.col("edges"), 2, F.greatest(F.size("edges") - 2, F.lit(0)))
        dec_bucket = F.lit(1) + F.size(F.filter(inner, lambda e: e < F.col("x")))
        many = F.col("nd") > max_values
        binned = j.select(
            "x", "label", "nd", "edges",
            F.when(many, dec_bucket).alias("dec_bucket"),
        )
        dec = binned.filter(F.col("dec_bucket").isNotNull()).groupBy("dec_bucket", "edges").agg(
            F.count(F.lit(1)).alias("buyers"), F.avg("label").alias("rate")
        ).select(
            F.col("dec_bucket").alias("bucket"),
            F.element_at("edges", F.col("dec_bucket")).alias("lower"),
            F.element_at("edges", F.col("dec_bucket") + 1).alias("upper"),
            "buyers", "rate",
        )
        few = binned.filter(F.col("dec_bucket").isNull()).groupBy("x").agg(
            F.count(F.lit(1)).alias("buyers"), F.avg("label").alias("rate")
        ).select(
            F.row_number().over(Window.orderBy("x")).alias("bucket"),
            F.col("x").alias("lower"), F.col("x").alias("upper"), "buyers", "rate",
        )
        parts.append(dec.unionByName(few).withColumn("feature", F.lit(name)))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.crossJoin(one_row(overall)).select(
        "feature",
        F.col("bucket").cast("int").alias("bucket"),
        "lower",
        "upper",
        F.col("buyers").cast("bigint").alias("buyers"),
        (F.col("rate") * F.lit(100.0)).alias("repurchase_pct"),
        "overall_pct",
    )


def high_intent_audience(scored: DataFrame, tx_features: DataFrame, shoppers_current: DataFrame,
                         q: float = 0.8) -> DataFrame:
    """Buyers at or above the q-quantile of predicted probability (ties kept), best first."""
    from shoplens.functions.stats import global_rank

    cut = quantile_frame(scored, {"q_cut": ("probability", q)})
    top = scored.crossJoin(one_row(cut)).filter(F.col("probability") >= F.col("q_cut")).drop("q_cut")
    enriched = (
        top.join(tx_features.select("customer_id", "orders", "recency_days", "spend"), "customer_id", "left")
        .join(shoppers_current.select("customer_id", "segment", "country"), "customer_id", "left")
    )
    ranked = global_rank(enriched, [F.col("probability").desc(), F.col("customer_id").asc()], "rank")
    return ranked.select(
        "customer_id", "probability", F.col("rank").cast("int").alias("rank"), "orders", "recency_days", "spend",
        "segment", "country",
    )

"""Approximate aggregates for fast dashboards over the full history.

HyperLogLog++ distinct counts and Greenwald-Khanna style percentiles keep a
fixed-size sketch per group, so their memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numeric import money

# Relative standard deviation of the distinct-count sketch; 1% keeps almost
# every month within 5% of the exact count.
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
AMOUNT_QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def approx_monthly_buyers(done: DataFrame, sessions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month: sketch-based distinct buyers and session visitors."""
    buyers = done.groupBy("year_month").agg(F.approx_count_distinct("customer_id", rsd).alias("buyers"))
    visitors = sessions.filter(F.col("year_month").isNotNull()).groupBy("year_month").agg(
        F.approx_count_distinct("customer_id", rsd).alias("visitors")
    )
    return buyers.join(visitors, "year_month", "full").select(
        "year_month",
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"),
    )


def approx_amount_quantiles(
    lines_with_category: DataFrame, qs=AMOUNT_QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per category and q: an approximate quantile of line amounts."""
    agg = lines_with_category.groupBy("category").agg(
        F.percentile_approx(money("total_amount"), list(qs), accuracy).alias("v")
    )
    return agg.select(
        "category",
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z"),
    ).select("category", F.col("z.q").alias("q"), F.col("z.value").alias("value"))

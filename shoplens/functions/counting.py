"""Distinct orders and buyers per group, counted without copying rows.

Spark answers several distinct counts in one aggregate by copying every row once
for each of them. Lines lead to orders and orders to buyers, so the same counts
follow from aggregating in steps, each over fewer rows than the one before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_orders_and_buyers(lines: DataFrame, by: list[str], orders: dict[str, Column], buyers: dict[str, Column] | None = None,
                            sums: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``by`` (one row in all if it is empty) with distinct counts and sums.

    ``orders`` and ``buyers`` map an output name to a condition on lines: the
    count is that of the different ``transaction_id`` or ``customer_id`` among the
    lines that meet it. ``sums`` maps a name to a value to add up. Null ids are not
    counted; a null in ``by`` is a group of its own.
    """
    buyers, sums = buyers or {}, sums or {}
    none = F.lit(0).cast("bigint")
    known = F.col("transaction_id").isNotNull()
    totals = [F.sum(f"_sum_{s}").alias(f"_sum_{s}") for s in sums] + [F.sum(f"_order_{o}").alias(f"_order_{o}") for o in orders]
    who = F.struct("customer_id", *[F.coalesce(c, F.lit(False)).alias(b) for b, c in buyers.items()])
    rows = lines.groupBy(*by, "transaction_id").agg(
        *[F.sum(c).alias(f"_sum_{s}") for s, c in sums.items()],
        *[F.max((known & F.coalesce(c, F.lit(False))).cast("bigint")).alias(f"_order_{o}") for o, c in orders.items()],
        *[F.collect_set(F.when(F.col("customer_id").isNotNull(), who)).alias("_who")] if buyers else [])
    if buyers:
        rows = rows.select("*", F.posexplode_outer("_who").alias("_place", "_buyer"))
        first = F.coalesce(F.col("_place") == 0, F.lit(True))  # an order of several buyers counts with the first one
        rows = rows.select(*by, "_buyer", *[F.when(first, F.col(c)).alias(c) for c in rows.columns if c.startswith(("_sum_", "_order_"))])
        rows = rows.groupBy(*by, F.col("_buyer.customer_id").alias("_id")).agg(
            *totals, *[F.max(F.col("_buyer")[b].cast("bigint")).alias(f"_buyer_{b}") for b in buyers])
    counts = rows.groupBy(*by).agg(*totals, *[F.sum(f"_buyer_{b}").alias(f"_buyer_{b}") for b in buyers])
    return counts.select(*by, *[F.col(f"_sum_{s}").alias(s) for s in sums],
                         *[F.coalesce(f"_order_{o}", none).alias(o) for o in orders],
                         *[F.coalesce(f"_buyer_{b}", none).alias(b) for b in buyers])

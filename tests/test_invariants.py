"""Invariants that hold whatever the data: joins keep rows, parts add up, layout does not matter."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.operators import customers, rfm, sales, wide
from shoplens.plans.common import Inputs


def test_wide_tables_keep_every_row(spark, odd):
    inp = Inputs(spark, odd)
    tw = wide.transactions_wide(inp.lines, inp.shoppers, inp.products)
    assert tw.count() == inp.lines.count()
    assert tw.select("transaction_id", "line_no").distinct().count() == tw.count()
    assert wide.sessions_wide(inp.sessions, inp.shoppers).count() == inp.sessions.count()
    assert wide.reviews_wide(inp.reviews, inp.shoppers, inp.products).count() == inp.reviews.count()


def test_new_plus_returning_is_total(spark, odd):
    nvr = customers.new_vs_returning(Inputs(spark, odd).done()).collect()
    assert all(abs(r["new_gmv"] + r["returning_gmv"] - r["gmv"]) < 1e-6 for r in nvr)
    assert all(r["new_buyers"] <= r["buyers"] and r["new_orders"] <= r["orders"] for r in nvr)


def test_each_buyer_has_one_segment(spark, odd):
    inp = Inputs(spark, odd)
    seg = rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_values(inp.done(), inp.shoppers)))
    assert seg.count() == seg.select("customer_id").distinct().count()
    assert seg.filter(F.col("segment_name").isNull()).count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd):
    inp = Inputs(spark, odd)
    base = sorted(tuple(r) for r in sales.monthly_sales(inp.done()).collect())
    shuffled = sorted(tuple(r) for r in sales.monthly_sales(inp.done().repartition(17, "customer_id")).collect())
    assert base == shuffled
    v1 = sorted(tuple(r) for r in rfm.rfm_values(inp.done(), inp.shoppers).collect())
    v2 = sorted(tuple(r) for r in rfm.rfm_values(inp.done().repartition(3), inp.shoppers.repartition(5)).collect())
    assert v1 == v2


def test_hot_customer_is_not_lost(spark, sf001):
    inp = Inputs(spark, sf001)
    done = inp.done()
    hot = done.groupBy("customer_id").count().orderBy(F.col("count").desc()).first()
    tagged = customers.first_purchase_cohort(done).filter(F.col("customer_id") == hot["customer_id"])
    assert tagged.count() == hot["count"]

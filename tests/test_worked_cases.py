"""Small cases whose answers were worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.functions import stats
from shoplens.operators import customers, evaluation, funnel, products, rfm, sales

# How many of the 125 triples of scores fall in each segment.
SEGMENT_CELLS = {
    "champion": 8, "loyal": 10, "high_spend_new": 8, "new": 12, "promising": 9, "high_value_win_back": 8, "at_risk": 10,
    "about_to_lapse": 14, "one_time_big_spender": 6, "lost": 4, "general": 36,
}


def done_lines(spark, rows):
    """Completed lines of (transaction_id, line_no, customer_id, year_month, amount)."""
    lines = spark.createDataFrame(rows, "transaction_id long, line_no int, customer_id long, year_month string, amount double")
    return lines.withColumn("total_amount", F.col("amount").cast("decimal(18,2)"))


def test_orders_are_counted_once_however_many_lines_they_have(spark):
    lines = done_lines(spark, [(1, 1, 5, "2024-01", 10.0), (1, 2, 5, "2024-01", 30.0), (2, 1, 5, "2024-01", 20.0)])
    row = sales.monthly_sales(lines).first()
    assert (row["orders"], row["gmv"], row["aov"]) == (2, 60.0, 30.0)


def scores(spark, values):
    table = spark.createDataFrame([(i, 1, 1, float(v)) for i, v in enumerate(values)],
                                  "customer_id long, recency int, frequency long, monetary double")
    return [r["m"] for r in rfm.rfm_scores(table).orderBy("customer_id").collect()]


def test_quantiles_and_quintile_scores(spark):
    values = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    assert stats.quantile_frame(values, {"q": ("x", 0.25)}).first()["q"] == 1.75
    assert scores(spark, [1, 2, 2, 3, 4, 5, 6, 7, 8, 9]) == [1, 1, 1, 2, 3, 3, 4, 4, 5, 5]
    assert scores(spark, [1, 1, 1, 1, 1, 1, 2, 3, 4, 11]) == [1] * 8 + [2, 5]
    assert scores(spark, [3, 3, 3]) == [3, 3, 3]


def test_discounts_above_the_last_band_are_left_out(spark):
    rows = [(i, d, 1) for i, d in enumerate([0, 10, 11, 25, 52])]
    lines = spark.createDataFrame(rows, "transaction_id long, discount_applied int, quantity int").withColumn(
        "total_amount", F.lit(1).cast("decimal(18,2)"))
    assert [r["orders"] for r in products.discount_bands(lines).orderBy("band_no").collect()] == [1, 1, 2, 0]


def test_cohort_periods(spark):
    months = ["2023-02", "2023-03", "2023-04", "2023-05", "2023-06"]
    lines = done_lines(spark, [(i, 1, 5, m, 1.0) for i, m in enumerate(months)])
    for period, want in (("days30", [0, 1, 2, 4]), ("calendar", [0, 1, 2, 3, 4])):
        got = {r["period"] for r in customers.cohort_retention(lines, period=period).collect()}
        assert got == set(want)


def test_two_orders_in_the_first_month_are_one_new_buyer(spark):
    row = customers.new_vs_returning(done_lines(spark, [(1, 1, 5, "2024-01", 1.0), (2, 1, 5, "2024-01", 1.0)])).first()
    assert (row["new_orders"], row["new_buyers"]) == (2, 1)


def test_paid_orders_can_exceed_converted_sessions(spark):
    visit = spark.createDataFrame([(5, 0, 1, 1)], "customer_id long, bounced int, cart_additions int, converted int")
    lines = done_lines(spark, [(i, 1, 5, "2024-01", 10.0) for i in range(3)])
    stages = funnel.funnel_overall(visit, lines)
    last = stages.filter("stage = 'paid'").first()
    assert (last["count"], last["pct_of_previous"]) == (3, 300.0)
    assert funnel.funnel_loss_value(stages, lines).filter("to_stage = 'paid'").first()["lost_value"] == -20.0


def test_conversion_rises_in_the_second_half(spark):
    months = spark.createDataFrame([("2024-01", 10.0), ("2024-02", 20.0), ("2024-03", 30.0)], "year_month string, conversion double")
    row = funnel.conversion_trend(months).first()
    assert (row["first_half"], row["second_half"]) == (10.0, 25.0) and "up" in tuple(row)


def test_unknown_customers_count_as_a_country_of_their_own(spark):
    lines = done_lines(spark, [(1, 1, 5, "2024-01", 10.0), (2, 1, 6, "2024-01", 90.0)])
    known = spark.createDataFrame([(5, "DE")], "customer_id long, country string")
    got = {r["country"]: r["share_pct"] for r in sales.country_pareto(lines, known).collect()}
    assert got == {"DE": 10.0, None: 90.0}


def test_metrics_of_tied_scores(spark):
    rows = [("m", y, p, int(p >= 0.5)) for y, p in ((0, 0.1), (0, 0.6), (1, 0.6), (1, 0.9))]
    row = evaluation.model_metrics(spark.createDataFrame(rows, "model string, label int, p double, prediction int")).first()
    assert (row["auc"], row["accuracy"], row["recall"]) == (0.875, 0.75, 1.0)
    assert row["precision"] == pytest.approx(2 / 3) and row["f1"] == pytest.approx(0.8)


def test_every_score_triple_has_its_segment(spark):
    one_to_five = F.explode(F.sequence(F.lit(1), F.lit(5)))
    triples = spark.range(1).select(one_to_five.alias("r")).select("r", one_to_five.alias("f")).select("r", "f", one_to_five.alias("m"))
    counts = {r["segment_name"]: r["count"] for r in rfm.rfm_segments(triples).groupBy("segment_name").count().collect()}
    assert counts == SEGMENT_CELLS

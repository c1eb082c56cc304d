"""Hand-worked cases of the campaign and catalog checks."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from shoplens.operators import campaigns, products

LINES = "transaction_id long, customer_id long, transaction_ts timestamp_ntz, total_amount decimal(18,2), " \
        "country string, category string, payment_method string, year_month string"


def _lines(spark, rows):
    return spark.createDataFrame([
        (order, buyer, dt.datetime.fromisoformat(day), Decimal(amount), country, "Toys", None, day[:7])
        for order, buyer, day, amount, country in rows], LINES)


def test_a_change_is_split_between_more_and_larger_orders(spark):
    # Two orders of 10 in January, none in February, three of 20 in March; one country only starts in March.
    lines = _lines(spark, [(1, 1, "2024-01-05", "10", "DE"), (2, 1, "2024-01-06", "10", "DE"), (3, 1, "2024-03-01", "20", "DE"),
                           (4, 2, "2024-03-02", "20", "DE"), (5, 3, "2024-03-03", "20", "FR")])
    got = {(r["dimension"], r["value"]): r for r in campaigns.sales_change_drivers(lines).collect()}
    assert {r["year_month"] for r in got.values()} == {"2024-03"}
    whole = got["all", "all"]
    assert (whole["orders_effect"], whole["aov_effect"]) == (15.0, 25.0)
    assert (got["country", "FR"]["orders_effect"], got["country", "FR"]["aov_effect"]) == (20.0, 0.0)
    assert got["payment_method", None]["gmv"] == 60


def test_orders_are_counted_for_one_dimension_at_a_time(spark):
    changes = campaigns.sales_change_drivers(_lines(spark, [(1, 1, "2024-01-05", "10", "DE"), (2, 1, "2024-02-06", "10", "DE")]))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    by_order = [keys for keys in re.findall(r"keys=\[([^]]*)", plan) if "transaction_id" in keys]
    assert by_order and not any("dimension" in keys or "country" in keys and "category" in keys for keys in by_order)


def test_a_promotion_wins_buyers_without_earlier_orders(spark):
    first, last = dt.date(2024, 3, 10), dt.date(2024, 3, 11)
    lines = _lines(spark, [
        (1, 1, "2024-03-09T23:59:59", "10", "DE"), (2, 1, "2024-03-10", "30", "DE"), (3, 2, "2024-03-11T23:59:59", "5", "DE"),
        (4, 3, "2024-03-11", "5", None), (5, 2, "2024-03-12", "20", "FR"), (6, None, "2024-03-10", "1", "DE"),
        (7, 3, "2024-03-14", "99", "DE")])
    got = {(r["dimension"], r["value"]): r for r in campaigns.promotion_impact(
        lines, campaigns.buyers_won(lines, first, last), first, last).collect()}
    whole = got["all", "all"]
    assert (whole["gmv_before"], whole["gmv_during"], whole["gmv_after"], whole["orders_during"]) == (10, 41, 20, 4)
    assert (whole["lift_pct"], whole["new_buyers"], whole["returned_buyers"]) == (310.0, 2, 2)
    assert (got["country", None]["lift_pct"], got["country", None]["new_buyers"]) == (None, 1)
    assert got["country", "FR"]["new_buyers"] == 0


def test_ratings_agree_up_to_exactly_half_a_tenth(spark):
    catalog = spark.createDataFrame([(1, 4.3, 4), (2, 4.2, 4), (3, 4.0, 0), (4, None, 1)],
                                    "product_id long, avg_rating double, num_ratings int")
    reviews = spark.createDataFrame([(p, r) for p in (1, 2) for r in (5, 4, 4, 4)] + [(4, 5), (5, 2), (5, None)],
                                    "product_id long, rating int")
    got = {r["product_id"]: r for r in products.rating_reconciliation(catalog, reviews).collect()}
    assert [got[p]["rating_agrees"] for p in range(1, 6)] == [True, True, None, None, None]
    assert [got[p]["count_agrees"] for p in range(1, 6)] == [True, True, True, True, None]
    assert (got[5]["in_catalog"], got[5]["rated"], got[3]["mean_rating"]) == (False, 1, None)
    off = products.rating_reconciliation(catalog.selectExpr("product_id", "avg_rating + 0.11 AS avg_rating", "num_ratings"), reviews)
    assert not off.filter("product_id = 1").first()["rating_agrees"]

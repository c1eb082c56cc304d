"""Products bought by the same customers, and distinct counts without copied rows, against direct counting."""

from __future__ import annotations

import io
import random
from collections import defaultdict
from contextlib import redirect_stdout
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplens.functions.counting import count_orders_and_buyers
from shoplens.operators import affinity
from shoplens.operators.affinity import also_bought


def brute_also_bought(rows, min_common, k):
    customers, buyers = {c for c, _ in rows}, defaultdict(set)
    for customer, product in rows:
        if product is not None:
            buyers[product].add(customer)
    out = []
    for a, own in buyers.items():
        found = []
        for b, others in buyers.items():
            common = len(own & others)
            lift = Fraction(common * len(customers), len(own) * len(others))
            if a != b and common >= min_common and lift >= 1:
                found.append((-lift, -common, b, common / len(own)))
        out += [(a, i + 1, b, -common, share, pytest.approx(float(-lift)))
                for i, (lift, common, b, share) in enumerate(sorted(found)[:k])]
    return sorted(out)


@pytest.mark.parametrize("sizes", [{}, {"per_block": 7, "most": 60}])
def test_also_bought_counts_a_customer_of_the_whole_catalog(spark, tmp_path, sizes):
    rng = random.Random(4)
    rows = [(0, p) for p in range(90)] * 2 + [(c, None) for c in range(30, 40)]
    rows += [(c, int(rng.paretovariate(0.7)) % 90) for c in range(1, 150) for _ in range(rng.randint(1, 12))]
    rows += [(c, p) for c in range(200, 206) for p in (-5, 10**12)]
    done = spark.createDataFrame(rows, "customer_id long, product_id long")
    found = also_bought(done, str(tmp_path), min_common=3, k=4, **sizes)
    assert sorted(map(tuple, found.collect())) == brute_also_bought(rows, 3, 4)
    assert also_bought(done.limit(0), str(tmp_path)).count() == 0


def plan_of(df) -> str:
    shown = io.StringIO()
    with redirect_stdout(shown):
        df.explain()
    return shown.getvalue()


def test_orders_and_buyers_are_counted_once(spark):
    rows = [("a", 1, 7, 2), ("a", 1, 7, 3), ("a", 1, 8, 4), ("a", 2, 7, None), ("a", None, None, 5), (None, 1, 9, 1), (None, 3, None, 1)]
    lines = spark.createDataFrame(rows, "g string, transaction_id long, customer_id long, v int")
    large = F.col("v") > 2
    found = count_orders_and_buyers(lines, ["g"], {"orders": F.lit(True), "large_orders": large},
                                    {"buyers": F.lit(True), "large_buyers": large}, {"total": F.col("v")})
    assert sorted(map(tuple, found.collect()), key=str) == [("a", 14, 2, 1, 2, 2), (None, 2, 2, 0, 1, 0)]
    nothing = count_orders_and_buyers(lines.limit(0), [], {"orders": F.lit(True)}, {"buyers": F.lit(True)})
    assert [tuple(r) for r in nothing.collect()] == [(0, 0)]


def test_counts_are_gone_through_few_times(monkeypatch):
    rows = pd.DataFrame([(0, True, [10 * i, 10 * i + 1], [10 * i, 10 * i + 1, 10 * i + 2]) for i in range(1000)],
                        columns=["block", "whole", "own", "products"])
    rows[["own", "products"]] = rows[["own", "products"]].map(np.array)
    handled, counted = [], affinity._counted
    monkeypatch.setattr(affinity, "BATCH_PAIRS", 20)
    monkeypatch.setattr(affinity, "_counted", lambda own, *rest: (handled.append(len(own)), counted(own, *rest))[1])
    found = pd.concat(affinity._common(iter([rows, rows]), 2))
    assert len(found) == 4000 and (found["common_buyers"] == 2).all()
    assert sum(handled) < 10 * 8000

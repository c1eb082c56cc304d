"""Column helpers: whole days, rounding, quantiles, bins and calendar fields."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shoplens.functions import numeric, stats
from shoplens.functions.calendar import add_order_calendar
from shoplens.operators import cleaning, customers, rfm


def test_whole_days_counts_24_hour_spans(spark):
    df = spark.createDataFrame(
        [("2024-01-01 23:00:00", "2024-01-03 01:00:00"), ("2024-03-09 12:00:00", "2024-03-10 12:15:00"),
         ("2024-01-01 00:00:00", "2024-01-01 23:59:59")], "a string, b string",
    ).select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    assert [r[0] for r in df.select(numeric.whole_days("a", "b")).collect()] == [1, 1, 0]


def test_epoch_seconds_ignore_session_zone(spark):
    df = spark.createDataFrame([("2024-03-10 02:30:00",)], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        values = []
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            values.append(df.select(numeric.epoch_seconds("t")).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert values[0] == values[1] == 1710037800
    back = df.select(numeric.from_epoch_seconds(numeric.epoch_seconds("t")).alias("x")).first()[0]
    assert str(back) == "2024-03-10 02:30:00"


def test_rounding_matches_numpy(spark):
    vals = [1.015, 2.675, 0.125, -1.005, 1234.5650001, 0.5]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "x double").select(numeric.round_half_even("x")).collect()]
    assert got == [float(np.round(v, 2)) for v in vals]


def test_quantiles_match_pandas(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    qs = [0.0, 0.2, 0.25, 0.5, 0.8, 0.95, 1.0]
    got = df.agg(stats.quantile_agg("x", qs)).first()[0]
    assert np.allclose(got, pd.Series(vals).quantile(qs).tolist())


def test_histogram_includes_max_and_handles_constant(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (10.0,)], "x double")
    h = {r["bin"]: r["n"] for r in stats.equal_width_histogram(df, "x", 5).collect()}
    assert h == {1: 2, 2: 1, 3: 0, 4: 0, 5: 1}
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    h2 = {r["bin"]: r["n"] for r in stats.equal_width_histogram(const, "x", 4).collect()}
    assert h2 == {1: 2, 2: 0, 3: 0, 4: 0}


def test_right_closed_bands(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 0, 1, 10, 11, 25, 26, 51, 52]], "d int")
    got = [r[0] for r in df.select(stats.right_closed_band("d", [-1, 0, 10, 25, 51])).collect()]
    assert got == [None, 1, 2, 2, 3, 3, 4, 4, None]


def test_global_rank_matches_sorted_order(spark):
    df = spark.range(0, 500).select((F.col("id") * 37 % 101).alias("v"), F.col("id"))
    ranked = stats.global_rank(df, [F.col("v").desc(), F.col("id")], "rank", partitions=7)
    got = [r["id"] for r in ranked.orderBy("rank").collect()]
    want = [r["id"] for r in df.orderBy(F.col("v").desc(), "id").collect()]
    assert got == want
    assert [r["rank"] for r in ranked.orderBy("rank").collect()] == list(range(1, 501))


def test_running_totals_match_a_window_per_group(spark):
    # One hot group holds most rows, so it spans several range partitions.
    rows = [("hot" if i % 5 else ("a" if i % 2 else None), i * 0.5, i % 3, 1 - i % 2) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, p double, a long, b long")
    got = stats.running_totals(df, ["g"], [F.col("p").desc()], ["a", "b"], partitions=6).collect()
    pdf = pd.DataFrame(rows, columns=["g", "p", "a", "b"]).sort_values("p", ascending=False)
    pdf["g"] = pdf["g"].fillna("<null>")
    pdf["cum_a"] = pdf.groupby("g")["a"].cumsum()
    pdf["cum_b"] = pdf.groupby("g")["b"].cumsum()
    want = {(r.g, r.p): (r.cum_a, r.cum_b) for r in pdf.itertuples()}
    assert len(got) == len(rows)
    assert {(r["g"] or "<null>", r["p"]): (r["cum_a"], r["cum_b"]) for r in got} == want


def test_quantile_frame_matches_pandas(spark):
    rnd = np.random.default_rng(11)
    n = 5000
    pdf = pd.DataFrame({"a": rnd.integers(0, 40, n).astype(float), "b": rnd.lognormal(3, 1, n).round(2)})
    pdf.loc[::17, "b"] = np.nan
    df = spark.createDataFrame(pdf).withColumn("none", F.lit(None).cast("double"))
    specs = {"qa": ("a", [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]), "mb": ("b", 0.5), "qb": ("b", [0.77, 0.33]),
             "gone": ("none", 0.5), "all_gone": ("none", [0.1, 0.2])}
    got = stats.quantile_frame(df, specs).first()
    assert list(got.asDict()) == list(specs)
    assert np.allclose(got["qa"], pdf["a"].quantile(specs["qa"][1]))
    assert np.isclose(got["mb"], pdf["b"].median()) and np.allclose(got["qb"], pdf["b"].quantile([0.77, 0.33]))
    assert got["gone"] is None and got["all_gone"] is None


def test_quantiles_leave_out_nan_and_take_empty_tables(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 5)] + [(float("nan"),)] * 4 + [(None,)], "x double")
    assert stats.quantile_frame(df, {"m": ("x", 0.5)}).first()["m"] == 3.0
    assert stats.quantile_frame(df.limit(0), {"m": ("x", 0.5)}).collect() == [(None,)]


def test_grouped_quantiles_match_percentile(spark):
    rnd = np.random.default_rng(3)
    rows = [("hot", float(v)) for v in rnd.integers(0, 50, 3000)]
    rows += [("small", float(v)) for v in rnd.normal(10, 3, 7).round(2)]
    rows += [(None, 1.0), (None, 4.0), ("small", None), ("small", float("nan"))]
    rows += [("empty", None), ("one", 2.5)]
    df = spark.createDataFrame(rows, "g string, x double")
    names = {"q10": 0.1, "median": 0.5, "q75": 0.75}
    got = stats.grouped_quantiles(df, ["g"], "x", names, [F.count(F.lit(1)).alias("n")])
    assert got.columns == ["g", "n", "q10", "median", "q75"]
    want = df.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.percentile(F.when(~F.isnan("x"), F.col("x")), F.lit(q)).alias(k) for k, q in names.items()],
    )
    g = {r["g"]: r.asDict() for r in got.collect()}
    w = {r["g"]: r.asDict() for r in want.collect()}
    assert g.keys() == w.keys()
    for key in w:
        for k in ["n", *names]:
            assert (g[key][k] is None and w[key][k] is None) or abs(g[key][k] - w[key][k]) < 1e-9, (key, k)


def test_calendar_fields(spark):
    df = spark.createDataFrame([("2024-01-07 13:05:00",), (None,)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("transaction_ts"))
    rows = add_order_calendar(df).collect()
    assert (rows[0]["day_of_week"], rows[0]["day_of_week_name"], rows[0]["is_weekend"], rows[0]["quarter"]) == (6, "Sunday", 1, 1)
    assert rows[1]["year_month"] is None and rows[1]["is_weekend"] is None


def test_gender_and_category_normalization(spark):
    g = spark.createDataFrame([(v,) for v in ["f ", "Female", "MALE", "non-binary", "Prefer Not To Say", "x", None]], "g string")
    assert [r[0] for r in g.select(cleaning.normalize_gender(F.col("g"))).collect()] == [
        "F", "F", "M", "Non-binary", "Prefer not to say", None, None]
    p = spark.createDataFrame(
        [(1, "Toys"), (2, "TOYS "), (3, "toys"), (4, "Toys"), (5, "Books"), (6, "BOOKS"), (7, None)],
        "product_id long, category string")
    got = {r["product_id"]: r["category"] for r in cleaning.clean_products(p).collect()}
    assert got == {1: "Toys", 2: "Toys", 3: "Toys", 4: "Toys", 5: "BOOKS", 6: "BOOKS", 7: None}


def test_cohort_period_uses_thirty_day_buckets(spark):
    rows = [(1, 1, 9, "2023-02"), (2, 1, 9, "2023-03"), (3, 1, 8, "2023-01"), (4, 1, 8, "2023-03")]
    done = spark.createDataFrame(rows, "transaction_id long, line_no int, customer_id long, year_month string")
    got = {(r["cohort_month"], r["period"]): r["active"] for r in customers.cohort_retention(done).collect()}
    assert got == {("2023-02", 0): 1, ("2023-01", 0): 1, ("2023-01", 1): 1}


def test_quintile_scores_fall_back_to_equal_width(spark):
    vals = spark.createDataFrame([(i, 1 + (i % 2), 1, float(i)) for i in range(10)],
                                 "customer_id long, recency int, frequency long, monetary double")
    s = {r["customer_id"]: r for r in rfm.rfm_scores(vals).collect()}
    assert {r["f"] for r in s.values()} == {3}
    assert s[0]["m"] == 1 and s[9]["m"] == 5
    assert {s[0]["r"], s[1]["r"]} == {5, 1}

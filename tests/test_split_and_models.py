"""Split sizes, repeatability, and that the models learn a planted signal."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shoplens.operators import evaluation, features, models
from shoplens.plans import repurchase


def labels_frame(spark, n=5000, share=0.3, seed=1):
    rnd = random.Random(seed)
    rows = [(i * 7 + 3, 1 if rnd.random() < share else 0) for i in range(n)]
    return spark.createDataFrame(rows, "customer_id long, label int")


def test_split_sizes_exact_per_class(spark):
    lab = labels_frame(spark)
    split = features.stratified_split(lab, test=0.2, seed=42, buckets_bits=6)
    counts = {(r["label"], r["is_test"]): r["n"] for r in split.groupBy("label", "is_test").agg(F.count("*").alias("n")).collect()}
    for label in (0, 1):
        total = counts[(label, True)] + counts[(label, False)]
        assert abs(counts[(label, True)] - round(0.2 * total)) <= 1
    assert split.count() == lab.count()


def test_split_is_repeatable_under_repartition(spark):
    lab = labels_frame(spark)
    a = {r["customer_id"] for r in features.stratified_split(lab).filter("is_test").collect()}
    b = {r["customer_id"] for r in features.stratified_split(lab.repartition(13)).filter("is_test").collect()}
    c = {r["customer_id"] for r in features.stratified_split(lab, seed=7).filter("is_test").collect()}
    assert a == b and a != c


def test_models_recover_planted_signal(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        x1, x2, noise = rnd.gauss(0, 1), rnd.gauss(0, 1), rnd.gauss(0, 1)
        label = 1 if 2.0 * x1 - 1.0 * x2 + 0.3 * noise > 0 else 0
        rows.append((i, label, [x1, x2, rnd.gauss(0, 1)]))
    data = spark.createDataFrame(rows, "customer_id long, label int, features array<double>")
    vec = models.as_vectors(data)
    train, test = vec.filter(F.col("customer_id") % 5 != 0), vec.filter(F.col("customer_id") % 5 == 0)
    for name, overrides in [("logistic", {}), ("random_forest", {"numTrees": 20}), ("gradient_boosting", {"maxIter": 10})]:
        model = models.train(name, train, **overrides)
        auc = evaluation.auc(models.predict(model, test, name)).first()["auc"]
        assert auc > 0.9, (name, auc)
        imp = dict(models.importances(model, ["x1", "x2", "x3"]))
        assert imp["x1"] > imp["x3"]


def test_features_ignore_rows_after_as_of(spark):
    lines = spark.createDataFrame(
        [(1, 1, 5, 100, "2024-01-01 10:00:00", 1, "10.00", 0, "completed"),
         (2, 1, 5, 100, "2024-03-01 10:00:00", 2, "30.00", 10, "completed")],
        "transaction_id long, line_no int, customer_id long, product_id long, ts string, quantity int, "
        "total_amount string, discount_applied int, status string",
    ).select("*", F.col("ts").cast("timestamp_ntz").alias("transaction_ts"),
             F.col("total_amount").cast("decimal(18,2)").alias("amt")).drop("ts", "total_amount") \
     .withColumnRenamed("amt", "total_amount")
    products = spark.createDataFrame([(100, "Toys")], "product_id long, category string")
    cut = F.lit("2024-02-01 00:00:00").cast("timestamp_ntz")
    f = features.transaction_features(lines, products, as_of=cut).first()
    assert f["orders"] == 1 and f["spend"] == 10.0 and f["recency_days"] == 30


def test_features_and_labels_read_stored_purchases(spark, odd):
    data = repurchase.RepurchaseData(spark, odd)
    assert all("/repurchase/purchases/" in f for f in data.done.inputFiles())
    assert data.done.exceptAll(data.inp.done().select(*data.done.columns)).isEmpty()
    assert data.done is data.done

"""Evaluation on fixed formula scores against direct computation."""

from __future__ import annotations

import random

from shoplens.operators import evaluation


def scored(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        label = 1 if rnd.random() < 0.4 else 0
        # Scores rounded to a coarse grid so ties occur.
        p = round(min(max(rnd.gauss(0.6 if label else 0.4, 0.2), 0.0), 1.0), 1)
        rows.append(("m", i, label, p, int(p >= 0.5)))
    return spark.createDataFrame(rows, "model string, customer_id long, label int, p double, prediction int"), rows


def brute_auc(rows):
    pos = [r[3] for r in rows if r[2] == 1]
    neg = [r[3] for r in rows if r[2] == 0]
    wins = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_auc_and_metrics(spark):
    df, rows = scored(spark)
    m = evaluation.model_metrics(df).first()
    assert abs(m["auc"] - brute_auc(rows)) < 1e-12
    tp = sum(1 for r in rows if r[2] == 1 and r[4] == 1)
    fp = sum(1 for r in rows if r[2] == 0 and r[4] == 1)
    fn = sum(1 for r in rows if r[2] == 1 and r[4] == 0)
    tn = len(rows) - tp - fp - fn
    assert abs(m["accuracy"] - (tp + tn) / len(rows)) < 1e-12
    prec, rec = tp / max(tp + fp, 1), tp / max(tp + fn, 1)
    assert abs(m["precision"] - prec) < 1e-12 and abs(m["recall"] - rec) < 1e-12
    assert abs(m["f1"] - 2 * prec * rec / (prec + rec)) < 1e-12


def test_roc_points(spark):
    df, rows = scored(spark)
    pts = {r["threshold"]: (r["fpr"], r["tpr"]) for r in evaluation.roc_points(df).collect()}
    P = sum(r[2] for r in rows)
    N = len(rows) - P
    assert pts[None] == (0.0, 0.0)
    for t in {r[3] for r in rows}:
        fpr = sum(1 for r in rows if r[2] == 0 and r[3] >= t) / N
        tpr = sum(1 for r in rows if r[2] == 1 and r[3] >= t) / P
        assert pts[t] == (fpr, tpr)
    assert len(pts) == len({r[3] for r in rows}) + 1


def test_confusion_and_report(spark):
    df, rows = scored(spark)
    cm = {(r["actual"], r["predicted"]): r["n"] for r in evaluation.confusion_matrix(df).collect()}
    for a in (0, 1):
        for p in (0, 1):
            assert cm[(a, p)] == sum(1 for r in rows if r[2] == a and r[4] == p)
    rep = {r["row_name"]: r for r in evaluation.classification_report(evaluation.confusion_matrix(df)).collect()}
    assert rep["accuracy"]["support"] == len(rows)
    assert rep["class_1"]["support"] == sum(r[2] for r in rows)
    p1 = cm[(1, 1)] / (cm[(1, 1)] + cm[(0, 1)])
    assert abs(rep["class_1"]["precision"] - p1) < 1e-12
    assert abs(rep["macro_avg"]["recall"] - (rep["class_0"]["recall"] + rep["class_1"]["recall"]) / 2) < 1e-12


def test_missing_class_gives_null_rates(spark):
    df = spark.createDataFrame([("m", 1, 1, 0.9, 1), ("m", 2, 1, 0.2, 0)],
                               "model string, customer_id long, label int, p double, prediction int")
    pts = evaluation.roc_points(df).collect()
    assert all(r["fpr"] is None for r in pts)
    cm = {(r["actual"], r["predicted"]): r["n"] for r in evaluation.confusion_matrix(df).collect()}
    assert cm[(0, 0)] == 0 and cm[(0, 1)] == 0 and len(cm) == 4

"""Exact evaluation of scored test rows: ROC, AUC, confusion matrix and reports.

Inputs are rows with ``model``, ``label`` (0/1), probability ``p`` and
``prediction``. Scores are first reduced to one row per distinct (model, p)
with positive and negative counts; ROC points are running sums over those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numeric import ratio
from shoplens.functions.stats import running_totals


def score_counts(preds: DataFrame) -> DataFrame:
    """Positives and negatives per (model, distinct score)."""
    return preds.groupBy("model", "p").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )


def _cumulative(preds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (model, distinct score): pos, neg, tp and fp of p >= score, all_pos and all_neg; and the totals per model.

    The running counts come from :func:`running_totals`, so a model with a
    score per buyer is spread over many tasks instead of one window task.
    The totals have one row per model and are broadcast.
    """
    counts = score_counts(preds)
    run = running_totals(counts, ["model"], [F.col("p").desc()], ["pos", "neg"])
    totals = counts.groupBy("model").agg(F.sum("pos").alias("all_pos"), F.sum("neg").alias("all_neg"))
    pts = run.join(F.broadcast(totals), "model").withColumnsRenamed({"cum_pos": "tp", "cum_neg": "fp"})
    return pts, totals


def roc_points(preds: DataFrame) -> DataFrame:
    """Per model and distinct threshold (descending): fpr and tpr of p >= threshold, plus a start row."""
    cum, totals = _cumulative(preds)
    pts = cum.select("model", F.col("p").alias("threshold"), "tp", "fp", "all_pos", "all_neg")
    start = totals.select(
        "model", F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("bigint").alias("tp"),
        F.lit(0).cast("bigint").alias("fp"), "all_pos", "all_neg",
    )
    allp = pts.unionByName(start)
    return allp.select(
        "model",
        "threshold",
        ratio("fp", "all_neg").alias("fpr"),
        ratio("tp", "all_pos").alias("tpr"),
    )


def auc(preds: DataFrame) -> DataFrame:
    """Trapezoidal area under each model's ROC curve (tied scores form one step).

    The step at a score adds neg / N in fpr and averages tpr before and after
    it: neg * (2 * tp - pos) / (2 * P * N). The numerator is summed as an exact
    integer, so the area does not depend on summation order.
    """
    step = F.col("neg").cast("decimal(38,0)") * (2 * F.col("tp") - F.col("pos")).cast("decimal(38,0)")
    per = _cumulative(preds)[0].groupBy("model").agg(
        F.sum(step).alias("num"), F.first("all_pos").alias("all_pos"), F.first("all_neg").alias("all_neg")
    )
    den = 2.0 * F.col("all_pos") * F.col("all_neg")
    return per.select("model", ratio(F.col("num").cast("double"), den).alias("auc"))


def model_metrics(preds: DataFrame) -> DataFrame:
    """Per model: AUC, accuracy and positive-class precision, recall and F1."""
    pos, pred = F.col("label") == 1, F.col("prediction") == 1
    counts = preds.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pos & pred).alias("tp"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(~pos & ~pred).alias("tn"),
    )
    m = counts.select(
        "model",
        ratio(F.col("tp") + F.col("tn"), "n").alias("accuracy"),
        (F.col("tp") / F.greatest(F.col("tp") + F.col("fp"), F.lit(1))).alias("precision"),
        (F.col("tp") / F.greatest(F.col("tp") + F.col("fn"), F.lit(1))).alias("recall"),
    )
    f1 = F.when(
        F.col("precision") + F.col("recall") > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return m.join(auc(preds), "model").select("model", "auc", "accuracy", "precision", "recall", f1.alias("f1"))


def confusion_matrix(preds: DataFrame) -> DataFrame:
    """Four rows of actual by predicted counts, zero-filled."""
    spark = preds.sparkSession
    spine = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    counts = preds.groupBy(F.col("label").alias("actual"), F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return spine.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1, support, accuracy and macro and weighted means."""
    c = confusion.groupBy().agg(
        *[
            F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n"))).alias(f"n{a}{p}")
            for a in (0, 1) for p in (0, 1)
        ]
    ).fillna(0)

    def cls(k: int):
        o = 1 - k
        tp, fp, fn = F.col(f"n{k}{k}"), F.col(f"n{o}{k}"), F.col(f"n{k}{o}")
        prec = F.coalesce(ratio(tp, tp + fp), F.lit(0.0))
        rec = F.coalesce(ratio(tp, tp + fn), F.lit(0.0))
        f1 = F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0))
        return prec, rec, f1, (tp + fn).cast("bigint")

    p0, r0, f0, s0 = cls(0)
    p1, r1, f1, s1 = cls(1)
    total = (s0 + s1).cast("bigint")
    acc = ratio(F.col("n00") + F.col("n11"), total)

    def wavg(a, b):
        return F.try_divide(a * s0 + b * s1, total.cast("double"))

    rows = [
        ("class_0", p0, r0, f0, s0),
        ("class_1", p1, r1, f1, s1),
        ("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), acc, total),
        ("macro_avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        ("weighted_avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), total),
    ]
    structs = [
        F.struct(
            F.lit(n).alias("row_name"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
            f.cast("double").alias("f1"), s.alias("support"),
        )
        for n, p, r, f, s in rows
    ]
    return c.select(F.explode(F.array(*structs)).alias("s")).select("s.*")

"""Repurchase classifiers on MLlib.

The three learners follow the usual settings of their single-machine
counterparts: an L2 logistic regression with C = 1 on the summed log-loss
(MLlib minimises the mean loss, so ``regParam = 1 / (C * n_train)``, and the
inputs are already standardized), a 100-tree forest of depth 10 with
square-root feature sampling, and 100 rounds of depth-5 boosting with learning
rate 0.1. Training data is persisted for the iterative fits and released
afterwards. Tree learners cache node ids and checkpoint every ten iterations
(to the session's checkpoint folder), so deep trees and 100 boosting rounds do
not rebuild a growing lineage.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_NAMES = ("logistic", "random_forest", "gradient_boosting")


def as_vectors(inputs: DataFrame) -> DataFrame:
    """customer_id, label (double) and a features vector from the array column."""
    return inputs.select(
        "customer_id", F.col("label").cast("double").alias("label"), array_to_vector("features").alias("features")
    )


def make_estimator(name: str, n_train: int, seed: int = 42, **overrides):
    """The MLlib estimator for ``name`` with the library's settings, optionally overridden."""
    if name == "logistic":
        params = dict(maxIter=1000, regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
                      standardization=False, fitIntercept=True, tol=1e-6)
        params.update(overrides)
        return LogisticRegression(**params)
    if name == "random_forest":
        params = dict(numTrees=100, maxDepth=10, featureSubsetStrategy="sqrt", seed=seed,
                      subsamplingRate=1.0, bootstrap=True, cacheNodeIds=True, checkpointInterval=10)
        params.update(overrides)
        return RandomForestClassifier(**params)
    if name == "gradient_boosting":
        params = dict(maxIter=100, maxDepth=5, stepSize=0.1, lossType="logistic", seed=seed,
                      cacheNodeIds=True, checkpointInterval=10)
        params.update(overrides)
        return GBTClassifier(**params)
    raise ValueError(f"unknown model {name!r}")


def train(name: str, train_rows: DataFrame, seed: int = 42, **overrides):
    """Fit one of the three models on (label, features) rows."""
    data = train_rows.persist()
    try:
        n = data.count()
        return make_estimator(name, n, seed, **overrides).fit(data)
    finally:
        data.unpersist()


def predict(model, rows: DataFrame, name: str) -> DataFrame:
    """customer_id, label, positive-class probability p and prediction (p >= 0.5)."""
    scored = model.transform(rows)
    p = vector_to_array("probability")[1]
    return scored.select(
        F.lit(name).alias("model"),
        "customer_id",
        F.col("label").cast("int").alias("label"),
        p.alias("p"),
        (p >= 0.5).cast("int").alias("prediction"),
    )


def importances(model, feature_names) -> list[tuple[str, float]]:
    """Impurity importances of a tree model, else absolute logistic coefficients."""
    if hasattr(model, "featureImportances"):
        values = model.featureImportances.toArray().tolist()
    elif hasattr(model, "coefficients"):
        values = [abs(v) for v in model.coefficients.toArray().tolist()]
    else:
        values = [1.0] * len(feature_names)
    return list(zip(feature_names, [float(v) for v in values]))

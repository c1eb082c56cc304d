"""Repurchase model jobs: features, labels, training, evaluation, scoring and the audience export.

The prepared model inputs (scaled features, label and split flag per buyer)
are written once and read back, which cuts the lineage before the iterative
MLlib fits. Fitted models are saved under a name that includes a checksum of
those inputs, so evaluation jobs reuse a model fitted on identical data and
refit whenever the data changes.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property, reduce

from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import cleaning, evaluation, features, models
from shoplens.plans.common import TABLES_SQL, Inputs
from shoplens.sources.sinks import export_csv, path_exists, publish, write_and_read, write_parquet

MODEL_CLASSES = {
    "logistic": LogisticRegressionModel,
    "random_forest": RandomForestClassificationModel,
    "gradient_boosting": GBTClassificationModel,
}

PURCHASE_COLUMNS = [
    "customer_id", "transaction_id", "product_id", "transaction_ts", "total_amount", "quantity", "discount_applied",
]


class RepurchaseData:
    """Features, labels, model inputs and the split for one folder of raw tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.inp = Inputs(spark, data_dir)
        self.spark = spark
        self._prepared = None
        self._staged = None
        self._predictions = {}

    @cached_property
    def done(self) -> DataFrame:
        """The columns of completed lines that features and labels need, written once and read back.

        They are read several times, and finding the current versions of all lines moves every line.
        Curated lines are current ones in files already.
        """
        lines = self.inp.done().select(*PURCHASE_COLUMNS)
        return lines if self.inp.curated else write_and_read(lines, self.inp.out("repurchase", "purchases"))

    def tx_features(self) -> DataFrame:
        return features.transaction_features(self.done, self.inp.stored("products"))

    def session_features(self) -> DataFrame:
        return features.session_features(self.inp.sessions)

    def feature_matrix(self) -> DataFrame:
        purchases = write_and_read(self.tx_features(), self.inp.out("repurchase", "transaction_features"))
        return features.feature_matrix(purchases, self.session_features(), self.inp.stored("shoppers"))

    def labels(self) -> DataFrame:
        return features.repurchase_labels(self.done)

    def staged(self) -> tuple[DataFrame, DataFrame]:
        """Feature matrix and labels, written once and read back.

        Imputation and scaling scan the matrix several times; reading a
        written table avoids recomputing the joins for each scan and cuts the
        lineage before model fitting.
        """
        if self._staged is None:
            fm = write_and_read(self.feature_matrix(), self.inp.out("repurchase", "feature_matrix"))
            labels = write_and_read(self.labels(), self.inp.out("repurchase", "labels"))
            self._staged = (fm, labels)
        return self._staged

    def model_inputs(self) -> DataFrame:
        fm, labels = self.staged()
        return features.model_inputs(fm, labels)

    def split(self) -> DataFrame:
        return features.stratified_split(self.staged()[1])

    def prepared(self) -> DataFrame:
        """customer_id, label, features array, is_test: written once, then read back."""
        if self._prepared is None:
            data = self.model_inputs().join(self.split().select("customer_id", "is_test"), "customer_id")
            self._prepared = write_and_read(data, self.inp.out("repurchase", "model_inputs"))
        return self._prepared

    def checksum(self) -> str:
        row = self.prepared().agg(
            F.sum(F.xxhash64("customer_id", "label", "features", "is_test").cast("decimal(38,0)")).cast("string").alias("h"),
            F.count(F.lit(1)).alias("n"),
        ).first()
        return f"{row['n']}-{(row['h'] or '0').replace('-', 'm')}"

    def vectors(self, test: bool) -> DataFrame:
        return models.as_vectors(self.prepared().filter(F.col("is_test") == test))

    def model(self, name: str, retrain: bool = False):
        """The fitted model ``name`` for these inputs, loaded if already saved, else fitted and saved."""
        path = self.inp.out("repurchase", "models", f"{name}-{self.checksum()}")
        if not retrain and path_exists(self.inp.spark, f"{path}/metadata"):
            return MODEL_CLASSES[name].load(path)
        fitted = models.train(name, self.vectors(test=False))
        fitted.write().overwrite().save(path)
        return fitted

    def test_predictions(self, name: str) -> DataFrame:
        return models.predict(self.model(name), self.vectors(test=True), name)

    def predictions(self, names=models.MODEL_NAMES) -> DataFrame:
        """Test predictions of the named models, written once and read back.

        Metrics, ROC points and the confusion matrix each scan the
        predictions; reading a written table keeps them from scoring the test
        rows with every model again.
        """
        key = tuple(names)
        if key not in self._predictions:
            preds = reduce(lambda a, b: a.unionByName(b), [self.test_predictions(n) for n in names])
            path = self.inp.out("repurchase", "test_predictions", "-".join(names))
            self._predictions[key] = write_and_read(preds, path)
        return self._predictions[key]


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten purchase features per buyer from completed lines."""
    return RepurchaseData(spark, data_dir).tx_features()


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight browsing features per customer from deduplicated sessions."""
    return RepurchaseData(spark, data_dir).session_features()


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 model features per buyer, categories coded."""
    return RepurchaseData(spark, data_dir).feature_matrix()


def repurchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's label: a completed purchase after the 80th-percentile time cutoff."""
    return RepurchaseData(spark, data_dir).labels()


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-imputed, standardized feature arrays with labels, one row per buyer."""
    return RepurchaseData(spark, data_dir).model_inputs()


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeatable 80/20 split of buyers within each label class."""
    return RepurchaseData(spark, data_dir).split()


def _train_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    data = RepurchaseData(spark, data_dir)
    preds = data.test_predictions(name)
    auc = evaluation.auc(preds).first()["auc"]
    n_train = data.prepared().filter(~F.col("is_test")).count()
    n_test = data.prepared().filter(F.col("is_test")).count()
    return spark.createDataFrame(
        [(name, n_train, n_test, auc)], "model string, train_rows bigint, test_rows bigint, test_auc double"
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or reuse) the logistic model and report its test AUC."""
    return _train_report(spark, data_dir, "logistic")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or reuse) the random forest and report its test AUC."""
    return _train_report(spark, data_dir, "random_forest")


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or reuse) the boosted trees and report their test AUC."""
    return _train_report(spark, data_dir, "gradient_boosting")


def _all_predictions(data: RepurchaseData) -> DataFrame:
    return data.predictions()


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC, accuracy, precision, recall and F1 of the three models."""
    return evaluation.model_metrics(_all_predictions(RepurchaseData(spark, data_dir)))


def best_model_name(metrics: DataFrame) -> str:
    """The model with the highest test AUC (ties by name)."""
    return metrics.orderBy(F.col("auc").desc(), "model").first()["model"]


def _chosen(data: RepurchaseData) -> tuple[str, DataFrame]:
    preds = _all_predictions(data)
    metrics = evaluation.model_metrics(preds)
    return best_model_name(metrics), metrics


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the logistic model's test predictions."""
    preds = RepurchaseData(spark, data_dir).predictions(("logistic",))
    return evaluation.roc_points(preds).select("threshold", "fpr", "tpr")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the logistic model's test predictions."""
    return evaluation.confusion_matrix(RepurchaseData(spark, data_dir).predictions(("logistic",)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    return evaluation.classification_report(confusion_matrix(spark, data_dir))


def _importance_frame(spark: SparkSession, model, n: int = 15) -> DataFrame:
    from pyspark.sql import Window

    rows = models.importances(model, features.FEATURES)
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), "feature")
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select(
        F.col("rank").cast("int").alias("rank"), "feature", "importance"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen most important features of the model with the best test AUC."""
    data = RepurchaseData(spark, data_dir)
    name, _ = _chosen(data)
    return _importance_frame(spark, data.model(name))


def feature_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repurchase rate by decile or value bucket of orders, recency and spend."""
    data = RepurchaseData(spark, data_dir)
    fm, labels = data.staged()
    return features.feature_response(fm, labels)


def score_buyers(data: RepurchaseData, name: str) -> DataFrame:
    """Positive-class probability of every buyer (training rows included) under model ``name``."""
    rows = models.as_vectors(data.prepared())
    return models.predict(data.model(name), rows, name).select(
        "customer_id", "label", F.col("p").alias("probability")
    )


def high_intent_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-probability buyers under the chosen model, exported as headed CSV parts without a byte-order mark."""
    data = RepurchaseData(spark, data_dir)
    name, _ = _chosen(data)
    audience = features.high_intent_audience(score_buyers(data, name), data.tx_features(), data.inp.stored("shoppers"))
    export_csv(audience, data.inp.out("exports", "high_intent_audience"), bom=False, single_file=False)
    return audience


def repurchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three models, keep the best by test AUC and score every buyer.

    Writes the metrics, the chosen model's importances, ROC curve and
    confusion matrix, and the high-intent audience CSV.
    """
    data = RepurchaseData(spark, data_dir)
    preds = _all_predictions(data)
    metrics = write_and_read(evaluation.model_metrics(preds), data.inp.out("repurchase", "model_metrics"))
    name = best_model_name(metrics)
    chosen = preds.filter(F.col("model") == name)
    model = data.model(name)
    model.write().overwrite().save(data.inp.out("repurchase", "chosen_model"))
    write_parquet(_importance_frame(spark, model), data.inp.out("repurchase", "feature_importance"))
    write_parquet(evaluation.roc_points(chosen), data.inp.out("repurchase", "roc_curve"))
    write_parquet(evaluation.confusion_matrix(chosen), data.inp.out("repurchase", "confusion_matrix"))
    scored = write_and_read(score_buyers(data, name), data.inp.out("repurchase", "scores"))
    audience = features.high_intent_audience(scored, data.tx_features(), data.inp.stored("shoppers"))
    export_csv(audience, data.inp.out("exports", "high_intent_audience"), bom=False, single_file=False)
    return scored


KNOWN_FEATURES = [c for c in features.FEATURES if c != "lifetime_value"]


def known_features(inp: Inputs, cutoff: datetime) -> DataFrame:
    """The feature matrix of every buyer known at ``cutoff``, from rows that had arrived by then.

    Later rows, and later versions of earlier rows, cannot change a feature.
    """
    at = F.lit(cutoff).cast("timestamp_ntz")
    lines = cleaning.curate_lines(inp.raw.order_lines.filter(F.col("ingested_at") <= at))
    sessions = inp.raw.web_sessions.filter((F.col("session_start") <= at) & (F.col("ingested_at") <= at))
    shoppers = cleaning.current_shoppers(inp.raw.shoppers.filter(F.col("updated_at") <= at))
    purchases = write_and_read(features.transaction_features(cleaning.done_lines(lines), inp.stored("products"), as_of=at),
                               inp.out("repurchase", "known_purchases"))
    known = write_and_read(shoppers, inp.out("repurchase", "known_shoppers"))
    return features.feature_matrix(purchases, features.session_features(cleaning.curate_sessions(sessions)), known)


def repurchase_model_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the repurchase models on what was known at the label cutoff and score every buyer known by then.

    Lifetime value and the churn flag are no features. Writes the metrics of the
    three models and saves the one with the best test AUC. Without a known buyer
    the result is empty.
    """
    inp = Inputs(spark, data_dir)
    out = lambda name: inp.out("repurchase_as_of", name)
    labels = write_and_read(features.repurchase_labels(inp.done()), out("labels"))
    first = labels.first()
    if first is None:
        return spark.createDataFrame([], "customer_id bigint, label int, is_test boolean, orders bigint, spend double, "
                                         "probability double")
    matrix = write_and_read(known_features(inp, first["cutoff"]), out("features"))
    label = F.coalesce("label", F.lit(0)).alias("label")
    known = matrix.select("customer_id").join(labels, "customer_id", "left").select("customer_id", label)
    split = write_and_read(features.stratified_split(known), out("split"))
    data = write_and_read(features.model_inputs(matrix, split, KNOWN_FEATURES, held_out="is_test"), out("model_inputs"))
    fitted = {name: models.train(name, models.as_vectors(data.filter(~F.col("is_test")))) for name in models.MODEL_NAMES}
    tested = [models.predict(model, models.as_vectors(data.filter("is_test")), name) for name, model in fitted.items()]
    predictions = write_and_read(reduce(DataFrame.unionByName, tested), out("test_predictions"))
    best = best_model_name(publish(evaluation.model_metrics(predictions), out("model_metrics")))
    fitted[best].write().overwrite().save(out("chosen_model"))
    scores = models.predict(fitted[best], models.as_vectors(data), best).select("customer_id", F.col("p").alias("probability"))
    return publish(split.join(matrix.select("customer_id", "orders", "spend"), "customer_id").join(scores, "customer_id").select(
        "customer_id", "label", "is_test", "orders", "spend", "probability"), out("scores"))


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

_TX = """
, bl AS (SELECT d.*, p.category FROM done d LEFT JOIN prod p USING (product_id) WHERE d.customer_id IS NOT NULL),
ref AS (SELECT max(transaction_ts) + INTERVAL 1 DAY AS now FROM bl),
per AS (
    SELECT customer_id, count(DISTINCT transaction_id) AS orders, sum(total_amount)::DOUBLE AS spend,
           CAST(sum(quantity) AS BIGINT) AS units,
           avg(CASE WHEN discount_applied > 0 THEN 1.0 ELSE 0.0 END::DOUBLE) AS discount_rate,
           count(DISTINCT product_id) AS products, count(DISTINCT category) AS categories,
           CAST(datediff('second', min(transaction_ts), max(transaction_ts)) // 86400 AS INTEGER) AS days_active,
           CAST(datediff('second', max(transaction_ts), (SELECT now FROM ref)) // 86400 AS INTEGER) AS recency_days
    FROM bl GROUP BY customer_id),
tf AS (
    SELECT customer_id, orders, spend, spend / orders AS aov, units, discount_rate, products, categories,
           days_active, recency_days, orders::DOUBLE / greatest(days_active, 1) AS order_rate
    FROM per)
"""

_SESSIONS = """
, sf AS (
    SELECT customer_id, count(*) AS sessions, avg(duration_seconds) AS mean_duration, avg(pages_viewed) AS mean_pages,
           avg(CASE WHEN bounced = 1 THEN 1.0 ELSE 0.0 END::DOUBLE) AS bounce_rate,
           avg(CASE WHEN converted = 1 THEN 1.0 ELSE 0.0 END::DOUBLE) AS conversion_rate,
           avg(CASE WHEN cart_additions > 0 THEN 1.0 ELSE 0.0 END::DOUBLE) AS cart_rate,
           avg(CASE WHEN device = 'mobile' THEN 1.0 ELSE 0.0 END::DOUBLE) AS mobile_rate,
           avg(CASE WHEN channel = 'organic' THEN 1.0 ELSE 0.0 END::DOUBLE) AS organic_rate
    FROM sess WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""


def _codes(col: str) -> str:
    return (
        f", {col}_codes AS (SELECT {col}, CAST(row_number() OVER (ORDER BY {col}) - 1 AS INTEGER) AS {col}_code "
        f"FROM (SELECT DISTINCT {col} FROM buyer_attrs WHERE {col} IS NOT NULL) t)"
    )


_MATRIX = _TX + _SESSIONS + """
, buyer_attrs AS (SELECT * FROM shop WHERE customer_id IN (SELECT customer_id FROM tf))
""" + "".join(_codes(c) for c in features.CODED) + """
, fm AS (
    SELECT tf.*, coalesce(sf.sessions, 0) AS sessions, coalesce(sf.mean_duration, 0.0) AS mean_duration,
           coalesce(sf.mean_pages, 0.0) AS mean_pages, coalesce(sf.bounce_rate, 0.0) AS bounce_rate,
           coalesce(sf.conversion_rate, 0.0) AS conversion_rate, coalesce(sf.cart_rate, 0.0) AS cart_rate,
           coalesce(sf.mobile_rate, 0.0) AS mobile_rate, coalesce(sf.organic_rate, 0.0) AS organic_rate,
           a.age, a.email_opt_in, a.has_app, a.lifetime_value::DOUBLE AS lifetime_value,
           gc.gender_code, cc.country_code, sc.segment_code
    FROM tf LEFT JOIN sf USING (customer_id) LEFT JOIN shop a USING (customer_id)
         LEFT JOIN gender_codes gc ON a.gender = gc.gender
         LEFT JOIN country_codes cc ON a.country = cc.country
         LEFT JOIN segment_codes sc ON a.segment = sc.segment)
"""

_LABELS = """
, el AS (
    SELECT customer_id, datediff('second', TIMESTAMP '1970-01-01 00:00:00', transaction_ts) AS ep
    FROM done WHERE customer_id IS NOT NULL),
cut AS (SELECT quantile_cont(ep::DOUBLE, 0.8) AS c FROM el),
lab AS (SELECT customer_id, CAST(max(CASE WHEN ep > (SELECT c FROM cut) THEN 1 ELSE 0 END) AS INTEGER) AS label
        FROM el GROUP BY customer_id),
labels AS (
    SELECT customer_id, label, make_timestamp(CAST(round((SELECT c FROM cut) * 1000000) AS BIGINT)) AS cutoff,
           avg(label) OVER () AS positive_share
    FROM lab)
"""

TRANSACTION_FEATURES_SQL = TABLES_SQL + _TX + "SELECT * FROM tf"

SESSION_FEATURES_SQL = TABLES_SQL + _SESSIONS + "SELECT * FROM sf"

FEATURE_MATRIX_SQL = TABLES_SQL + _MATRIX + "SELECT * FROM fm"

REPURCHASE_LABELS_SQL = TABLES_SQL + _LABELS + "SELECT * FROM labels"

_F = features.FEATURES
MODEL_INPUTS_SQL = TABLES_SQL + _MATRIX + _LABELS + (
    ", d AS (SELECT fm.*, labels.label FROM fm JOIN labels USING (customer_id))"
    + ", fin AS (SELECT customer_id, label, "
    + ", ".join(f"CASE WHEN isfinite({c}::DOUBLE) THEN {c}::DOUBLE END AS {c}" for c in _F)
    + " FROM d)"
    + ", med AS (SELECT " + ", ".join(f"quantile_cont({c}, 0.5) AS med_{c}" for c in _F) + " FROM fin)"
    + ", filled AS (SELECT customer_id, label, "
    + ", ".join(f"coalesce({c}, med_{c}) AS {c}" for c in _F) + " FROM fin, med)"
    + ", mom AS (SELECT " + ", ".join(f"avg({c}) AS mu_{c}, stddev_pop({c}) AS sd_{c}" for c in _F) + " FROM filled)"
    + "\nSELECT customer_id, label, ["
    + ", ".join(f"CASE WHEN sd_{c} > 0 THEN ({c} - mu_{c}) / sd_{c} ELSE 0.0::DOUBLE END" for c in _F)
    + "] AS features FROM filled, mom"
)


def _response_sql(feature: str) -> str:
    x = f"{feature}::DOUBLE"
    deciles = "[" + ", ".join(f"{i / 10}" for i in range(11)) + "]"
    return f"""
    SELECT '{feature}' AS feature, bucket, lower, upper, buyers, repurchase_pct FROM (
        SELECT e.bucket, e.lower, e.upper, count(*) AS buyers, 100.0::DOUBLE * avg(label) AS repurchase_pct FROM (
            SELECT v.label, 1 + len(list_filter(st.edges[2:len(st.edges) - 1], lambda q: q < v.x)) AS bucket,
                   st.edges[1 + len(list_filter(st.edges[2:len(st.edges) - 1], lambda q: q < v.x))] AS lower,
                   st.edges[2 + len(list_filter(st.edges[2:len(st.edges) - 1], lambda q: q < v.x))] AS upper
            FROM (SELECT {x} AS x, label FROM d WHERE {feature} IS NOT NULL) v,
                 (SELECT count(DISTINCT {x}) AS nd, list_sort(list_distinct(quantile_cont({x}, {deciles}))) AS edges
                  FROM d WHERE {feature} IS NOT NULL) st
            WHERE st.nd > 10) e
        GROUP BY e.bucket, e.lower, e.upper
        UNION ALL
        SELECT CAST(row_number() OVER (ORDER BY x) AS INTEGER), x, x, buyers, repurchase_pct FROM (
            SELECT {x} AS x, count(*) AS buyers, 100.0::DOUBLE * avg(label) AS repurchase_pct FROM d
            WHERE {feature} IS NOT NULL AND (SELECT count(DISTINCT {x}) FROM d WHERE {feature} IS NOT NULL) <= 10
            GROUP BY {x}) w) t"""


FEATURE_RESPONSE_SQL = TABLES_SQL + _MATRIX + _LABELS + (
    ", d AS (SELECT fm.*, labels.label FROM fm JOIN labels USING (customer_id))"
    + ", resp AS (" + " UNION ALL ".join(_response_sql(f) for f in ("orders", "recency_days", "spend")) + ")"
    + "\nSELECT feature, CAST(bucket AS INTEGER) AS bucket, lower, upper, buyers, repurchase_pct, "
    + "(SELECT 100.0::DOUBLE * avg(label) FROM d) AS overall_pct FROM resp"
)

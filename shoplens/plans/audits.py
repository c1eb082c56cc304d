"""Profiling and data-quality jobs over the raw tables and current order lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import quality
from shoplens.plans.common import TABLES_SQL, Inputs, correlation_sql
from shoplens.sources.schemas import RAW_TABLES, TABLE_KEYS
from shoplens.sources.sinks import write_parquet

LINE_NUMERIC = ["quantity", "unit_price", "total_amount", "discount_applied", "shipping_cost"]

# References between the raw tables: (child table, child column, parent table, parent column).
REFERENCES = [
    ("order_lines", "customer_id", "shoppers", "customer_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("web_sessions", "customer_id", "shoppers", "customer_id"),
    ("reviews", "customer_id", "shoppers", "customer_id"),
    ("reviews", "product_id", "products", "product_id"),
]

DATE_COLUMNS = [
    ("shoppers", "signup_date"),
    ("shoppers", "updated_at"),
    ("order_lines", "transaction_ts"),
    ("order_lines", "ingested_at"),
    ("web_sessions", "session_start"),
    ("web_sessions", "ingested_at"),
    ("reviews", "review_date"),
]


def _raw(spark, data_dir) -> dict[str, DataFrame]:
    return Inputs(spark, data_dir).raw.all()


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and numeric versus other columns of each raw table, copies included."""
    return quality.table_overview(_raw(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count, percent, severity and rank of every column with nulls, per raw table."""
    return quality.missing_profile(_raw(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows beyond the first per key value, and keys on several rows, per raw table."""
    return quality.duplicate_keys(_raw(spark, data_dir), TABLE_KEYS)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, fully duplicated rows, missing cells and complete rows per raw table."""
    return quality.quality_summary(_raw(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of the numeric columns of current lines."""
    return quality.describe_numeric(Inputs(spark, data_dir).lines, LINE_NUMERIC)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, percents and ranks of the stored values of the categorical columns of current lines and shoppers."""
    inp = Inputs(spark, data_dir)
    lines = cleaning_latest_lines(inp)
    shoppers = latest_shoppers_as_stored(inp)
    return quality.value_counts(
        [(lines, "status"), (lines, "payment_method"), (shoppers, "gender"), (shoppers, "country"), (shoppers, "segment")]
    )


def cleaning_latest_lines(inp: Inputs) -> DataFrame:
    """Current line versions with values as stored (no normalization)."""
    from shoplens.operators.cleaning import latest_lines

    return latest_lines(inp.raw.order_lines)


def latest_shoppers_as_stored(inp: Inputs) -> DataFrame:
    """Current shopper versions with their values as stored (no normalization)."""
    from shoplens.operators.cleaning import latest_version

    return latest_version(inp.raw.shoppers, "customer_id", "updated_at")


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest value and null count of every date and timestamp column."""
    raw = _raw(spark, data_dir)
    return quality.date_coverage([(t, raw[t], c) for t, c in DATE_COLUMNS])


def _relations(raw: dict[str, DataFrame]):
    return [
        (f"{ct}.{cc}", raw[ct], cc, raw[pt], pc) for ct, cc, pt, pc in REFERENCES
    ]


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct child keys, orphan keys and orphan rows of the five references between tables."""
    return quality.foreign_key_audit(_relations(_raw(spark, data_dir)))


def iqr_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, IQR, the three-IQR upper fence and the lines above it for total_amount."""
    return quality.iqr_outlier_summary(Inputs(spark, data_dir).lines, "total_amount", 3.0)


def top_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest current lines by total_amount above the three-IQR fence."""
    out = quality.top_outliers(Inputs(spark, data_dir).lines, "total_amount", ["transaction_id", "line_no"], 3.0, 10)
    return out.select(
        F.col("rank").cast("int").alias("rank"), "transaction_id", "line_no", "customer_id", "product_id",
        "quantity", "total_amount",
    )


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatch classes of current lines; five sample lines per class are written beside it."""
    inp = Inputs(spark, data_dir)
    write_parquet(quality.amount_mismatch_samples(inp.lines), inp.out("audit", "amount_mismatch_samples"))
    return quality.amount_reconciliation(inp.lines)


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines more than three sample deviations from the mean, per numeric column with hits."""
    return quality.zscore_outliers(Inputs(spark, data_dir).lines, LINE_NUMERIC, 3.0)


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of completed line amounts with their mean and median."""
    done = Inputs(spark, data_dir).done(require_ts=False)
    return quality.value_histogram(done, "total_amount", 50).select("bin", "lower", "upper", "n", "mean", "median")


def numeric_target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary figures and a histogram of the lifetime value of current shoppers."""
    return quality.numeric_target_profile(Inputs(spark, data_dir).shoppers, "lifetime_value")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and points beyond them for total_amount and quantity of current lines."""
    return quality.box_stats(Inputs(spark, data_dir).lines, ["total_amount", "quantity"])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r and pair counts for every ordered pair of numeric line columns."""
    return quality.correlation_matrix(Inputs(spark, data_dir).lines, LINE_NUMERIC)


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten strongest distinct column pairs by absolute r, sign kept."""
    return quality.top_correlations(correlation_matrix(spark, data_dir), 10).select(
        F.col("rank").cast("int").alias("rank"), "col_a", "col_b", "r"
    )


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts, shares, distinct values and nulls of the churn flag of current shoppers."""
    return quality.target_profile(Inputs(spark, data_dir).shoppers, "is_churned")


def quality_audit_of(inp: Inputs) -> DataFrame:
    """The data-quality audit of an Inputs' raw tables."""
    raw = inp.raw.all()
    relations = [(ct, cc, raw[ct], cc, raw[pt], pc) for ct, cc, pt, pc in REFERENCES]
    return quality.quality_audit(raw, relations)


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cells, exact copies, repeated keys and orphan references of the five raw tables."""
    return quality_audit_of(Inputs(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str, table: str = "order_lines", target: str | None = None,
                    top_values: int = 10) -> DataFrame:
    """Profile one raw table in long form: (section, name, metric, value, label).

    Sections: overview, missing, numeric (describe), values (the ``top_values``
    most frequent of each string column), outliers (3-sigma hits), correlation and target (class
    shares of ``target``, or of the last integer column if none is named).
    """
    inp = Inputs(spark, data_dir)
    df = inp.raw.get(table)
    numeric = [f.name for f in df.schema.fields if quality.is_numeric(f.dataType)]
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]

    def long(frame: DataFrame, section: str, name, metrics: list[str], label=None) -> DataFrame:
        structs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
        return frame.select(
            F.lit(section).alias("section"),
            (F.lit(name) if isinstance(name, str) else name).cast("string").alias("name"),
            (label if label is not None else F.lit(None)).cast("string").alias("label"),
            F.explode(F.array(*structs)).alias("s"),
        ).select("section", "name", "s.metric", "s.value", "label")

    parts = [
        long(quality.table_overview({table: df}), "overview", table,
             ["rows", "columns", "numeric_columns", "other_columns"]),
        long(quality.missing_profile({table: df}), "missing", F.col("column_name"), ["nulls", "pct", "rank"],
             F.col("severity")),
        long(quality.describe_numeric(df, numeric), "numeric", F.col("column_name"),
             ["count", "mean", "stddev", "min", "p25", "p50", "p75", "max"]),
        long(quality.value_counts([(df, c) for c in strings]).filter(F.col("rank") <= top_values), "values",
             F.col("column_name"), ["n", "pct", "rank"], F.col("value")),
        long(quality.zscore_outliers(df, numeric, 3.0), "outliers", F.col("column_name"),
             ["mean", "stddev", "hits", "pct"]),
        long(quality.correlation_matrix(df, numeric).filter("col_a < col_b"), "correlation",
             F.concat_ws(":", "col_a", "col_b"), ["r", "n"]),
    ]
    target_col = target or next(
        (f.name for f in reversed(df.schema.fields) if f.dataType.simpleString() == "int"), None
    )
    if target_col is not None:
        parts.append(
            long(quality.target_profile(df, target_col), "target", F.lit(target_col),
                 ["n", "share", "distinct_values", "nulls"], F.col("value"))
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

def _union(parts) -> str:
    return "\nUNION ALL\n".join(parts)


_NUMERIC_DUCK = (
    "data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'DOUBLE') "
    "OR data_type LIKE 'DECIMAL%'"
)

TABLE_OVERVIEW_SQL = _union(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, CAST(count(*) AS INTEGER) AS columns, "
    f"CAST(count(*) FILTER (WHERE {_NUMERIC_DUCK}) AS INTEGER) AS numeric_columns, "
    f"CAST(count(*) FILTER (WHERE NOT ({_NUMERIC_DUCK})) AS INTEGER) AS other_columns "
    f"FROM information_schema.columns WHERE table_name = '{t}'"
    for t in RAW_TABLES
)

_NULLS = "WITH nulls AS (\n" + _union(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) AS rows FROM {t}"
    for t, schema in RAW_TABLES.items()
    for c in schema.fieldNames()
) + "\n)\n"

NUMERIC_TARGET_PROFILE_SQL = TABLES_SQL + """,
v AS (SELECT lifetime_value::DOUBLE AS x FROM shop),
figures AS (
    SELECT count(x) AS count, count(DISTINCT x) AS distinct_values, count(*) - count(x) AS nulls, avg(x) AS mean,
           stddev_samp(x) AS stddev, min(x) AS min, quantile_cont(x, 0.25) AS p25, median(x) AS median,
           quantile_cont(x, 0.75) AS p75, max(x) AS max
    FROM v
),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51)),
placed AS (
    SELECT CAST(CASE WHEN max = min THEN 1 ELSE least(50, floor((x - min) / ((max - min) / 50)) + 1) END AS INTEGER) AS bin
    FROM v, figures WHERE x IS NOT NULL
)
SELECT bin, min + (bin - 1) * ((max - min) / 50) AS lower, min + bin * ((max - min) / 50) AS upper,
       (SELECT count(*) FROM placed p WHERE p.bin = b.bin) AS n, f.*
FROM bins b, figures f
"""

MISSING_PROFILE_SQL = _NULLS + """
SELECT table_name, column_name, nulls, 100.0::DOUBLE * nulls / rows AS pct,
       CASE WHEN 100.0::DOUBLE * nulls / rows > 20 THEN 'high' WHEN 100.0::DOUBLE * nulls / rows > 5 THEN 'medium'
            ELSE 'low' END AS severity,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY nulls DESC, column_name) AS INTEGER) AS rank
FROM nulls WHERE nulls > 0
"""


def _repeats_sql(table: str, key) -> str:
    cols = ", ".join(key)
    notnull = " AND ".join(f"{k} IS NOT NULL" for k in key)
    return (
        f"SELECT coalesce(sum(n - 1), 0)::BIGINT AS extra_rows, count(*) FILTER (WHERE n > 1) AS repeated_keys "
        f"FROM (SELECT count(*) AS n FROM {table} WHERE {notnull} GROUP BY {cols}) t"
    )


DUPLICATE_KEYS_SQL = _union(
    f"SELECT '{t}' AS table_name, * FROM ({_repeats_sql(t, TABLE_KEYS[t])}) r" for t in RAW_TABLES
)


def _copies_sql(table: str) -> str:
    return f"((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d))"


QUALITY_SUMMARY_SQL = _union(
    f"SELECT '{t}' AS table_name, count(*) AS rows, {_copies_sql(t)} AS duplicate_rows, "
    f"CAST({' + '.join(f'(count(*) - count({c}))' for c in s.fieldNames())} AS BIGINT) AS missing_cells, "
    f"count(*) FILTER (WHERE {' AND '.join(f'{c} IS NOT NULL' for c in s.fieldNames())}) AS complete_rows, "
    f"100.0::DOUBLE * count(*) FILTER (WHERE {' AND '.join(f'{c} IS NOT NULL' for c in s.fieldNames())}) "
    f"/ count(*) AS complete_pct FROM {t}"
    for t, s in RAW_TABLES.items()
)

DESCRIBE_NUMERIC_SQL = TABLES_SQL + _union(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS stddev, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max FROM cur"
    for c in LINE_NUMERIC
)

VALUE_COUNTS_SQL = TABLES_SQL + ", vc AS (\n" + _union(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n FROM {src} "
    f"WHERE {c} IS NOT NULL GROUP BY {c}"
    for src, c in [
        ("line_versions", "status"), ("line_versions", "payment_method"), ("shopper_versions", "gender"),
        ("shopper_versions", "country"), ("shopper_versions", "segment"),
    ]
) + """
)
SELECT column_name, value, n, 100.0::DOUBLE * n / sum(n) OVER (PARTITION BY column_name) AS pct,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank
FROM vc
"""

DATE_COVERAGE_SQL = _union(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(min({c}) AS TIMESTAMP) AS earliest, "
    f"CAST(max({c}) AS TIMESTAMP) AS latest, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM {t}"
    for t, c in DATE_COLUMNS
)


def _orphans_sql(ct, cc, pt, pc) -> str:
    return (
        f"SELECT count(*) AS child_keys, count(*) FILTER (WHERE NOT found) AS orphan_keys, "
        f"coalesce(sum(rows) FILTER (WHERE NOT found), 0)::BIGINT AS orphan_rows FROM ("
        f"SELECT k, rows, k IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL) AS found FROM ("
        f"SELECT {cc} AS k, count(*) AS rows FROM {ct} WHERE {cc} IS NOT NULL GROUP BY {cc}) a) b"
    )


FOREIGN_KEY_AUDIT_SQL = _union(
    f"SELECT '{ct}.{cc}' AS relation, child_keys, orphan_keys, orphan_rows, "
    f"100.0::DOUBLE * orphan_keys / child_keys AS orphan_pct FROM ({_orphans_sql(ct, cc, pt, pc)}) o"
    for ct, cc, pt, pc in REFERENCES
)

_FENCE = """
, q AS (SELECT quantile_cont(total_amount::DOUBLE, 0.25) AS p25, quantile_cont(total_amount::DOUBLE, 0.75) AS p75
        FROM cur),
fence AS (SELECT p25, p75, p75 - p25 AS iqr, p75 + 3.0::DOUBLE * (p75 - p25) AS upper_fence FROM q)
"""

IQR_OUTLIER_SUMMARY_SQL = TABLES_SQL + _FENCE + """
SELECT p25, p75, iqr, upper_fence, count(*) FILTER (WHERE total_amount::DOUBLE > upper_fence) AS outliers,
       100.0::DOUBLE * count(*) FILTER (WHERE total_amount::DOUBLE > upper_fence) / count(*) AS outlier_pct
FROM cur, fence GROUP BY p25, p75, iqr, upper_fence
"""

TOP_OUTLIERS_SQL = TABLES_SQL + _FENCE + """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, transaction_id, line_no) AS INTEGER) AS rank,
       transaction_id, line_no, customer_id, product_id, quantity, total_amount
FROM cur, fence WHERE total_amount::DOUBLE > upper_fence
ORDER BY total_amount DESC, transaction_id, line_no LIMIT 10
"""

AMOUNT_RECONCILIATION_SQL = TABLES_SQL + """
, d AS (SELECT abs(quantity * unit_price - total_amount) AS diff FROM cur),
c AS (SELECT CASE WHEN diff > 0.10 THEN 'major' WHEN diff > 0 THEN 'minor' END AS class, diff FROM d)
SELECT class, count(*) AS lines, 100.0::DOUBLE * count(*) / (SELECT count(*) FROM cur) AS pct,
       CAST(max(diff) AS DECIMAL(18, 2)) AS max_diff
FROM c WHERE class IS NOT NULL GROUP BY class
"""

ZSCORE_OUTLIERS_SQL = TABLES_SQL + ", z AS (\n" + _union(
    f"SELECT '{c}' AS column_name, s.m AS mean, s.sd AS stddev, "
    f"(SELECT count(*) FROM cur WHERE s.sd > 0 AND abs({c}::DOUBLE - s.m) > 3.0::DOUBLE * s.sd) AS hits, s.n "
    f"FROM (SELECT avg({c}::DOUBLE) AS m, stddev_samp({c}::DOUBLE) AS sd, count({c}) AS n FROM cur) s"
    for c in LINE_NUMERIC
) + """
)
SELECT column_name, mean, stddev, hits, 100.0::DOUBLE * hits / n AS pct FROM z WHERE hits > 0
"""

AMOUNT_HISTOGRAM_SQL = TABLES_SQL + """
, v AS (SELECT total_amount::DOUBLE AS x FROM done_any WHERE total_amount IS NOT NULL),
st AS (SELECT min(x) AS lo, max(x) AS hi, avg(x) AS mean, quantile_cont(x, 0.5) AS median FROM v),
binned AS (
    SELECT CASE WHEN st.hi = st.lo THEN 1
                ELSE least(CAST(floor((x - st.lo) / ((st.hi - st.lo) / 50.0::DOUBLE)) AS INTEGER) + 1, 50) END AS bin
    FROM v, st),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51))
SELECT bins.bin, st.lo + (bins.bin - 1) * ((st.hi - st.lo) / 50.0::DOUBLE) AS lower,
       CASE WHEN bins.bin = 50 THEN st.hi ELSE st.lo + bins.bin * ((st.hi - st.lo) / 50.0::DOUBLE) END AS upper,
       (SELECT count(*) FROM binned b WHERE b.bin = bins.bin) AS n, st.mean, st.median
FROM bins, st
"""

BOX_STATS_SQL = TABLES_SQL + _union(
    f"SELECT '{c}' AS column_name, q.p25, q.p50, q.p75, "
    f"(SELECT min({c}::DOUBLE) FROM cur WHERE {c}::DOUBLE >= q.p25 - 1.5::DOUBLE * (q.p75 - q.p25)) AS lower_whisker, "
    f"(SELECT max({c}::DOUBLE) FROM cur WHERE {c}::DOUBLE <= q.p75 + 1.5::DOUBLE * (q.p75 - q.p25)) AS upper_whisker, "
    f"(SELECT count(*) FROM cur WHERE {c}::DOUBLE < q.p25 - 1.5::DOUBLE * (q.p75 - q.p25) "
    f"OR {c}::DOUBLE > q.p75 + 1.5::DOUBLE * (q.p75 - q.p25)) AS beyond "
    f"FROM (SELECT quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS p75 FROM cur) q"
    for c in ["total_amount", "quantity"]
)

CORRELATION_MATRIX_SQL = TABLES_SQL + correlation_sql("cur", LINE_NUMERIC)

TOP_CORRELATIONS_SQL = TABLES_SQL + ", m AS (\n" + correlation_sql("cur", LINE_NUMERIC) + """
)
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, col_a, col_b) AS INTEGER) AS rank, col_a, col_b, r
FROM m WHERE col_a < col_b AND r IS NOT NULL
ORDER BY abs(r) DESC, col_a, col_b LIMIT 10
"""

TARGET_PROFILE_SQL = TABLES_SQL + """
SELECT is_churned AS value, count(*) AS n, count(*)::DOUBLE / (SELECT count(is_churned) FROM shop) AS share,
       (SELECT count(DISTINCT is_churned) FROM shop) AS distinct_values,
       (SELECT count(*) FILTER (WHERE is_churned IS NULL) FROM shop) AS nulls
FROM shop WHERE is_churned IS NOT NULL GROUP BY is_churned
"""

DATA_QUALITY_AUDIT_SQL = _NULLS + ", checks AS (\n" + _union(
    ["SELECT table_name, 'null' AS check, column_name, nulls AS problems, rows AS checked FROM nulls"]
    + [
        f"SELECT '{t}', 'exact_copy', '*', {_copies_sql(t)}, (SELECT count(*) FROM {t})" for t in RAW_TABLES
    ]
    + [
        f"SELECT '{t}', 'repeated_key', '{s.fieldNames()[0]}', extra_rows, (SELECT count(*) FROM {t}) "
        f"FROM ({_repeats_sql(t, [s.fieldNames()[0]])}) r"
        for t, s in RAW_TABLES.items()
    ]
    + [
        f"SELECT '{ct}', 'orphan', '{cc}', orphan_keys, child_keys FROM ({_orphans_sql(ct, cc, pt, pc)}) o"
        for ct, cc, pt, pc in REFERENCES
    ]
) + """
)
SELECT table_name, "check", column_name, CAST(problems AS BIGINT) AS problems, CAST(checked AS BIGINT) AS checked,
       100.0::DOUBLE * problems / checked AS pct
FROM checks WHERE problems > 0
"""

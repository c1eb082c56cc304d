"""Profiling and data-quality operators.

Each audit reads a table once per question with one wide aggregation (all
columns' null counts in one ``agg``, for instance) and reshapes the one-row
result, instead of scanning once per column. Nothing is deleted: audits only
count and report.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.joins import one_row
from shoplens.functions.numeric import pct, ratio
from shoplens.functions.stats import equal_width_histogram, quantile_frame

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _stack(row: DataFrame, items: Sequence[tuple], fields: str) -> DataFrame:
    """Turn a one-row aggregate into rows: ``items`` are tuples of Columns, ``fields`` their names."""
    names = [f.strip() for f in fields.split(",")]
    structs = [F.struct(*[c.alias(n) for c, n in zip(item, names)]) for item in items]
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def is_numeric(dtype: T.DataType) -> bool:
    """Whether a Spark type counts as numeric in the overview."""
    return isinstance(dtype, NUMERIC_TYPES)


def table_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, columns and numeric and other columns of each named table."""
    rows = []
    for name, df in tables.items():
        n_num = sum(1 for f in df.schema.fields if is_numeric(f.dataType))
        n_all = len(df.schema.fields)
        rows.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"),
                "rows",
                F.lit(n_all).alias("columns"),
                F.lit(n_num).alias("numeric_columns"),
                F.lit(n_all - n_num).alias("other_columns"),
            )
        )
    return _union(rows)


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, nulls, rows) for every column of ``df``, from one scan."""
    row = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)],
    )
    return _stack(
        row,
        [(F.lit(c), F.col(f"n{i}").cast("bigint"), F.col("__rows")) for i, c in enumerate(df.columns)],
        "column_name, nulls, rows",
    )


def missing_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null counts, percents, severity and rank of the columns with nulls."""
    parts = [null_counts(df).withColumn("table_name", F.lit(name)) for name, df in tables.items()]
    nulls = _union(parts).filter(F.col("nulls") > 0)
    p = pct("nulls", "rows")
    rank = F.row_number().over(Window.partitionBy("table_name").orderBy(F.col("nulls").desc(), "column_name"))
    return nulls.select(
        "table_name",
        "column_name",
        "nulls",
        p.alias("pct"),
        F.when(p > 20, F.lit("high")).when(p > 5, F.lit("medium")).otherwise(F.lit("low")).alias("severity"),
        rank.alias("rank"),
    )


def key_repeats(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: extra_rows beyond the first per key and repeated_keys, rows with a null key part left out."""
    keyed = df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
    per_key = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("extra_rows"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("repeated_keys"),
    )


def duplicate_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rows beyond the first per key, and repeated keys, of each named table."""
    return _union(
        [key_repeats(df, keys[name]).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    )


def exact_copies(df: DataFrame) -> DataFrame:
    """One row: rows beyond the first among rows equal in every column (nulls equal).

    Only two 64-bit hashes of each row are shuffled, so long texts stay where they are.
    A hash passes over nulls, so it also takes whether each value is null.
    """
    values = [v for c in df.columns for v in (F.col(c), F.col(c).isNull())]
    row = [F.xxhash64(*values).alias("__row"), F.xxhash64(F.lit(1), *values).alias("__row2")]
    per_row = df.groupBy(*row).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def quality_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, duplicated rows, missing cells and complete rows of each named table."""
    parts = []
    for name, df in tables.items():
        cells = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("bigint") for c in df.columns])
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in df.columns])
        stats = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(cells).cast("bigint").alias("missing_cells"),
            F.count_if(complete).cast("bigint").alias("complete_rows"),
        )
        parts.append(
            stats.crossJoin(exact_copies(df)).select(
                F.lit(name).alias("table_name"),
                "rows",
                "duplicate_rows",
                F.coalesce("missing_cells", F.lit(0)).cast("bigint").alias("missing_cells"),
                "complete_rows",
                pct("complete_rows", "rows").alias("complete_pct"),
            )
        )
    return _union(parts)


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of ``cols``."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"c{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    quartiles = quantile_frame(df, {f"q{i}": (c, [0.25, 0.5, 0.75]) for i, c in enumerate(cols)})
    row = df.agg(*aggs).crossJoin(quartiles)
    return _stack(
        row,
        [
            (
                F.lit(c),
                F.col(f"c{i}"),
                F.col(f"mean{i}"),
                F.when(F.col(f"c{i}") >= 2, F.col(f"sd{i}")),
                F.col(f"min{i}"),
                F.col(f"q{i}")[0],
                F.col(f"q{i}")[1],
                F.col(f"q{i}")[2],
                F.col(f"max{i}"),
            )
            for i, c in enumerate(cols)
        ],
        "column_name, count, mean, stddev, min, p25, p50, p75, max",
    )


def value_counts(columns: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Frequency of each non-null value of each (frame, column), values as stored."""
    parts = [
        df.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        for df, c in columns
    ]
    counts = _union(parts)
    w = Window.partitionBy("column_name")
    return counts.select(
        "column_name",
        "value",
        "n",
        pct("n", F.sum("n").over(w)).alias("pct"),
        F.row_number().over(w.orderBy(F.col("n").desc(), "value")).alias("rank"),
    )


def date_coverage(columns: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Earliest, latest and null count of each (table, frame, column)."""
    parts = [
        df.agg(
            F.min(F.col(c).cast("timestamp_ntz")).alias("earliest"),
            F.max(F.col(c).cast("timestamp_ntz")).alias("latest"),
            F.count_if(F.col(c).isNull()).cast("bigint").alias("nulls"),
        ).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "earliest", "latest", "nulls")
        for t, df, c in columns
    ]
    return _union(parts)


def orphan_keys(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row: child_keys, orphan_keys and orphan_rows of one reference.

    Child keys are reduced to (key, rows) with a partial aggregation first, so
    a hot key crosses the shuffle once per task; the join is key-to-key.
    """
    keys = (
        child.filter(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("k"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(F.col(parent_col).alias("k")).filter(F.col("k").isNotNull()).distinct()
    flagged = keys.join(parents.withColumn("found", F.lit(True)), "k", "left")
    orphan = F.col("found").isNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("child_keys"),
        F.count_if(orphan).cast("bigint").alias("orphan_keys"),
        F.coalesce(F.sum(F.when(orphan, F.col("rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
    )


def foreign_key_audit(relations: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Child keys, orphan keys and orphan rows per named reference."""
    parts = [
        orphan_keys(child, ccol, parent, pcol).select(
            F.lit(name).alias("relation"),
            "child_keys",
            "orphan_keys",
            "orphan_rows",
            pct("orphan_keys", "child_keys").alias("orphan_pct"),
        )
        for name, child, ccol, parent, pcol in relations
    ]
    return _union(parts)


def iqr_fence(df: DataFrame, col: str, k: float = 3.0) -> DataFrame:
    """One row: quartiles, IQR and the upper fence at ``k`` IQRs."""
    q = quantile_frame(df, {"q": (col, [0.25, 0.75])})
    return q.select(
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p75"),
        (F.col("q")[1] - F.col("q")[0]).alias("iqr"),
        (F.col("q")[1] + F.lit(float(k)) * (F.col("q")[1] - F.col("q")[0])).alias("upper_fence"),
    )


def iqr_outlier_summary(df: DataFrame, col: str, k: float = 3.0) -> DataFrame:
    """Quartiles, fence and the count and share of rows above it."""
    fence = iqr_fence(df, col, k)
    flagged = df.select(F.col(col).cast("double").alias("x")).crossJoin(one_row(fence))
    return flagged.groupBy("p25", "p75", "iqr", "upper_fence").agg(
        F.count_if(F.col("x") > F.col("upper_fence")).cast("bigint").alias("outliers"),
        F.count(F.lit(1)).alias("lines"),
    ).select("p25", "p75", "iqr", "upper_fence", "outliers", pct("outliers", "lines").alias("outlier_pct"))


def top_outliers(df: DataFrame, col: str, order_keys: Sequence[str], k: float = 3.0, n: int = 10) -> DataFrame:
    """The ``n`` largest rows above the fence, ranked, ties by ``order_keys``."""
    fence = iqr_fence(df, col, k).select("upper_fence")
    above = df.crossJoin(one_row(fence)).filter(F.col(col).cast("double") > F.col("upper_fence"))
    w = Window.orderBy(F.col(col).desc(), *order_keys)
    return above.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).drop("upper_fence")


def amount_mismatches(lines: DataFrame, tol: str = "0.10") -> DataFrame:
    """Lines whose total differs from quantity * unit_price, classed minor (<= tol) or major."""
    diff = F.abs(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price") - F.col("total_amount"))
    d = lines.withColumn("diff", diff.cast("decimal(18,2)"))
    cls = F.when(F.col("diff") > F.lit(tol).cast("decimal(18,2)"), F.lit("major")).when(
        F.col("diff") > 0, F.lit("minor")
    )
    return d.withColumn("class", cls)


def amount_reconciliation(lines: DataFrame, tol: str = "0.10") -> DataFrame:
    """Per mismatch class: lines, percent of all lines and largest difference."""
    d = amount_mismatches(lines, tol)
    total = d.agg(F.count(F.lit(1)).alias("all_lines"))
    agg = d.filter(F.col("class").isNotNull()).groupBy("class").agg(
        F.count(F.lit(1)).alias("lines"), F.max("diff").alias("max_diff")
    )
    return agg.crossJoin(one_row(total)).select(
        "class", "lines", pct("lines", "all_lines").alias("pct"), F.col("max_diff").cast("decimal(18,2)")
    )


def amount_mismatch_samples(lines: DataFrame, tol: str = "0.10", n: int = 5) -> DataFrame:
    """The first ``n`` mismatched lines per class by (transaction_id, line_no).

    A rank-limited window plans as a per-task top-n before the shuffle.
    """
    d = amount_mismatches(lines, tol).filter(F.col("class").isNotNull())
    w = Window.partitionBy("class").orderBy("transaction_id", "line_no")
    return d.withColumn("sample_no", F.row_number().over(w)).filter(F.col("sample_no") <= n).select(
        "class", "sample_no", "transaction_id", "line_no", "quantity", "unit_price", "total_amount", "diff"
    )


def zscore_outliers(df: DataFrame, cols: Sequence[str], z: float = 3.0) -> DataFrame:
    """Per column with hits: mean, deviation, rows beyond ``z`` deviations and their percent."""
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"mean{i}") for i, c in enumerate(cols)],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"sd{i}") for i, c in enumerate(cols)],
    )
    hits = df.crossJoin(one_row(stats)).agg(
        *[F.first(f"mean{i}").alias(f"mean{i}") for i in range(len(cols))],
        *[F.first(f"sd{i}").alias(f"sd{i}") for i in range(len(cols))],
        *[
            F.count_if(
                (F.col(f"sd{i}") > 0)
                & (F.abs(F.col(c).cast("double") - F.col(f"mean{i}")) > F.lit(float(z)) * F.col(f"sd{i}"))
            ).alias(f"h{i}")
            for i, c in enumerate(cols)
        ],
        *[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    out = _stack(
        hits,
        [
            (F.lit(c), F.col(f"mean{i}"), F.col(f"sd{i}"), F.col(f"h{i}").cast("bigint"), F.col(f"n{i}"))
            for i, c in enumerate(cols)
        ],
        "column_name, mean, stddev, hits, n",
    )
    return out.filter(F.col("hits") > 0).select(
        "column_name", "mean", "stddev", "hits", pct("hits", "n").alias("pct")
    )


def value_histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of ``col`` with mean and median on every row."""
    values = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    stats = values.agg(F.avg("x").alias("mean")).crossJoin(quantile_frame(values, {"median": ("x", 0.5)}))
    return equal_width_histogram(values, "x", bins).crossJoin(one_row(stats))


def numeric_target_profile(df: DataFrame, target: str, bins: int = 50) -> DataFrame:
    """Histogram of a numeric target with many values, its summary figures on every row; nulls only counted."""
    x = df.select(F.col(target).cast("double").alias("x"))
    figures = x.agg(
        F.count("x").alias("count"), F.count_distinct("x").alias("distinct_values"),
        F.count_if(F.col("x").isNull()).alias("nulls"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("stddev"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    present = x.filter("x IS NOT NULL")
    q = quantile_frame(present, {"p25": ("x", 0.25), "median": ("x", 0.5), "p75": ("x", 0.75)})
    return equal_width_histogram(present, "x", bins).crossJoin(one_row(figures)).crossJoin(one_row(q)).select(
        "bin", "lower", "upper", "n", "count", "distinct_values", "nulls", "mean", "stddev", "min", "p25", "median", "p75", "max")


def box_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: quartiles, whiskers and the count of points beyond them."""
    parts = []
    for c in cols:
        x = df.select(F.col(c).cast("double").alias("x")).filter(F.col("x").isNotNull())
        q = quantile_frame(x, {"q": ("x", [0.25, 0.5, 0.75])}).select(
            F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
        ).withColumn("iqr", F.col("p75") - F.col("p25"))
        lo_f = F.col("p25") - F.lit(1.5) * F.col("iqr")
        hi_f = F.col("p75") + F.lit(1.5) * F.col("iqr")
        wh = x.crossJoin(one_row(q)).groupBy("p25", "p50", "p75", "iqr").agg(
            F.min(F.when(F.col("x") >= lo_f, F.col("x"))).alias("lower_whisker"),
            F.max(F.when(F.col("x") <= hi_f, F.col("x"))).alias("upper_whisker"),
            F.count_if((F.col("x") < lo_f) | (F.col("x") > hi_f)).alias("beyond_fence"),
        )
        # Points beyond the whiskers are exactly the points beyond the fences:
        # the whiskers are the furthest points inside them.
        parts.append(
            wh.select(
                F.lit(c).alias("column_name"), "p25", "p50", "p75", "lower_whisker", "upper_whisker",
                F.col("beyond_fence").cast("bigint").alias("beyond"),
            )
        )
    return _union(parts)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are present (NULL if a variance is 0)."""
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    aggs = []
    for i, j in pairs:
        y, x = F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")
        aggs += [
            F.regr_sxy(y, x).alias(f"sxy_{i}_{j}"),
            F.regr_sxx(y, x).alias(f"sxx_{i}_{j}"),
            F.regr_syy(y, x).alias(f"syy_{i}_{j}"),
            F.regr_count(y, x).alias(f"n_{i}_{j}"),
        ]
    row = df.agg(*aggs)
    items = []
    for i, j in pairs:
        sxx, syy = F.col(f"sxx_{i}_{j}"), F.col(f"syy_{i}_{j}")
        valid = (sxx > 0) & (syy > 0)
        r = F.when(valid, F.lit(1.0) if i == j else F.col(f"sxy_{i}_{j}") / F.sqrt(sxx * syy))
        n = F.col(f"n_{i}_{j}")
        items.append((F.lit(cols[i]), F.lit(cols[j]), r, n))
        if i != j:
            items.append((F.lit(cols[j]), F.lit(cols[i]), r, n))
    return _stack(row, items, "col_a, col_b, r, n")


def top_correlations(matrix: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` strongest distinct pairs of a correlation matrix."""
    pairs = matrix.filter((F.col("col_a") < F.col("col_b")) & F.col("r").isNotNull())
    w = Window.orderBy(F.abs("r").desc(), "col_a", "col_b")
    return pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select(
        "rank", "col_a", "col_b", "r"
    )


def target_profile(df: DataFrame, col: str) -> DataFrame:
    """Class counts and shares of ``col`` with its distinct and null counts."""
    stats = df.agg(
        F.countDistinct(col).alias("distinct_values"),
        F.count_if(F.col(col).isNull()).cast("bigint").alias("nulls"),
        F.count(col).alias("non_null"),
    )
    classes = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return classes.crossJoin(one_row(stats)).select(
        "value", "n", ratio("n", "non_null").alias("share"), "distinct_values", "nulls"
    )


def quality_audit(
    tables: Mapping[str, DataFrame],
    relations: Sequence[tuple[str, str, DataFrame, str, DataFrame, str]],
) -> DataFrame:
    """Problems per (table, check, column): nulls, exact copies, repeated first-column keys, orphans."""
    parts = []
    for name, df in tables.items():
        nulls = null_counts(df).select(
            F.lit(name).alias("table_name"), F.lit("null").alias("check"), "column_name",
            F.col("nulls").alias("problems"), F.col("rows").alias("checked"),
        )
        rows = df.agg(F.count(F.lit(1)).alias("checked"))
        copies = exact_copies(df).crossJoin(rows).select(
            F.lit(name).alias("table_name"), F.lit("exact_copy").alias("check"), F.lit("*").alias("column_name"),
            F.col("duplicate_rows").alias("problems"), "checked",
        )
        first = df.columns[0]
        repeats = key_repeats(df, [first]).crossJoin(rows).select(
            F.lit(name).alias("table_name"), F.lit("repeated_key").alias("check"), F.lit(first).alias("column_name"),
            F.col("extra_rows").alias("problems"), "checked",
        )
        parts += [nulls, copies, repeats]
    for table, col, child, ccol, parent, pcol in relations:
        parts.append(
            orphan_keys(child, ccol, parent, pcol).select(
                F.lit(table).alias("table_name"), F.lit("orphan").alias("check"), F.lit(col).alias("column_name"),
                F.col("orphan_keys").alias("problems"), F.col("child_keys").alias("checked"),
            )
        )
    out = _union(parts).filter(F.col("problems") > 0)
    return out.select(
        "table_name", "check", "column_name",
        F.col("problems").cast("bigint").alias("problems"),
        F.col("checked").cast("bigint").alias("checked"),
        pct("problems", "checked").alias("pct"),
    )

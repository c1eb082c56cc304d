"""Quantiles, histograms, bands and shares.

Exact quantiles of large columns and groups come from :func:`quantile_frame` and
:func:`grouped_quantiles`. :func:`quantile_agg` is an aggregate for small groups,
or an approximate one with a given ``accuracy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quantile_agg(c, q, accuracy: int | None = None) -> Column:
    """Aggregate giving the q-quantile (or an array for a list of q) of ``c`` as double."""
    x = _col(c).cast("double")
    qs = list(q) if isinstance(q, (list, tuple)) else q
    if accuracy is None:
        return F.percentile(x, F.lit(qs) if not isinstance(qs, list) else F.array(*[F.lit(float(v)) for v in qs]))
    return F.percentile_approx(x, qs, accuracy).cast("array<double>" if isinstance(qs, list) else "double")


def median_agg(c, accuracy: int | None = None) -> Column:
    return quantile_agg(c, 0.5, accuracy)


def equal_width_histogram(
    values: DataFrame,
    col: str,
    bins: int,
    lo: Column | None = None,
    hi: Column | None = None,
) -> DataFrame:
    """Counts in ``bins`` equal-width, left-closed bins; the last bin includes the maximum.

    ``values`` holds one numeric column ``col`` (nulls are ignored). The range
    is [min, max] unless given. When min equals max every value lands in bin 1.
    Returns bin (1-based), lower, upper, n, with empty bins as n = 0.
    """
    x = F.col(col).cast("double")
    vals = values.select(x.alias("x")).filter(F.col("x").isNotNull())
    rng = vals.agg(
        (lo if lo is not None else F.min("x")).alias("lo"),
        (hi if hi is not None else F.max("x")).alias("hi"),
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = (
        vals.crossJoin(F.broadcast(rng))
        .select(
            F.when(F.col("hi") == F.col("lo"), F.lit(1))
            .otherwise(F.least(F.floor((F.col("x") - F.col("lo")) / width).cast("int") + 1, F.lit(bins)))
            .alias("bin")
        )
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spine = rng.select(
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"),
        "lo",
        "hi",
    ).select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") == bins, F.col("hi"))
        .otherwise(F.col("lo") + F.col("bin") * width)
        .alias("upper"),
    )
    return (
        spine.join(binned, "bin", "left")
        .select("bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def right_closed_band(c, edges: Sequence[float]) -> Column:
    """Band number 1..len(edges)-1 for (edge[i-1], edge[i]]; NULL outside every band."""
    x = _col(c)
    expr = None
    for i in range(1, len(edges)):
        cond = (x > F.lit(edges[i - 1])) & (x <= F.lit(edges[i]))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def band_labels(edges: Sequence, fmt=str) -> list[str]:
    return [f"({fmt(edges[i - 1])},{fmt(edges[i])}]" for i in range(1, len(edges))]


def share_pct(c, over: Window | None = None) -> Column:
    """100 * c / sum(c) over the whole (already aggregated, small) frame."""
    w = over if over is not None else Window.partitionBy()
    return F.try_divide(_col(c).cast("double") * F.lit(100.0), F.sum(_col(c)).over(w).cast("double"))


def running_sum(c, order: Sequence[Column]) -> Column:
    """Running sum in ``order`` with a ROWS frame, for small aggregated frames."""
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(_col(c)).over(w)


def rank_in(order: Sequence[Column], partition: Sequence[str] = ()) -> Column:
    w = Window.partitionBy(*partition).orderBy(*order)
    return F.row_number().over(w)


def global_rank(df: DataFrame, order, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position of each row in ``order`` without a single-task window.

    Rows are range-partitioned on the order keys and numbered inside each
    partition; each partition's offset is the running count of the partitions
    before it (a table with one row per partition). Needs a checkpoint folder
    (``spark.checkpoint.dir``). Ties in ``order`` should
    be broken by a key so the positions are deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The partitioned rows are checkpointed (to the session's checkpoint
    # folder) so the numbering and the partition sizes read the same
    # assignment of rows to partitions, even if a task is retried.
    parted = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    numbered = parted.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_n")).alias("_off"),
    )
    return numbered.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + F.col("_rn")).drop(
        "_pid", "_rn", "_off"
    )


def running_totals(df: DataFrame, group: Sequence[str], order: Sequence[Column], sums: Sequence[str],
                   prefix: str = "cum_", partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``sums`` in ``order`` within each ``group``.

    Unlike a window partitioned by ``group`` alone, no group is handled by one
    task: rows are range-partitioned on (group, order), summed inside each
    partition, and each (partition, group) piece adds the totals of the same
    group's pieces in earlier partitions (a table with at most one row per
    partition and group). ``order`` must not tie within a
    group. Needs a checkpoint folder (``spark.checkpoint.dir``).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group] + list(order)
    # Checkpointed so the running sums and the piece totals see the same
    # assignment of rows to partitions, even if a task is retried. The group
    # is carried as one struct so that NULL group values still match.
    parted = (
        df.repartitionByRange(n, *keys)
        .select("*", F.spark_partition_id().alias("_pid"), F.struct(*group).alias("_g"))
        .checkpoint(eager=True)
    )
    inside = Window.partitionBy("_pid", "_g").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = parted.select("*", *[F.sum(s).over(inside).alias(f"_in_{s}") for s in sums])
    pieces = parted.groupBy("_pid", "_g").agg(*[F.sum(s).alias(f"_piece_{s}") for s in sums])
    earlier = Window.partitionBy("_g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        "_pid", "_g", *[F.coalesce(F.sum(f"_piece_{s}").over(earlier), F.lit(0)).alias(f"_off_{s}") for s in sums]
    )
    out = summed.join(offsets, ["_pid", "_g"])
    return out.select(
        *df.columns, *[(F.col(f"_off_{s}") + F.col(f"_in_{s}")).alias(f"{prefix}{s}") for s in sums]
    )


def _quantiles(values: DataFrame, qs: Sequence[float]) -> DataFrame:
    """``_k`` and ``_q0``, ``_q1``, ...: the quantiles ``qs`` of ``_x`` within each ``_k``; nulls and NaN are left out.

    Equal values are counted first. Running counts over the distinct values then
    show which value holds each needed rank, so no task gathers a whole column
    or group. Needs a checkpoint folder (``spark.checkpoint.dir``).
    """
    counts = values.filter(F.col("_x").isNotNull() & ~F.isnan("_x")).groupBy("_k", "_x").agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_totals(counts, ["_k"], [F.col("_x")], ["_c"])
    ranked = ranked.join(ranked.groupBy("_k").agg(F.max("cum__c").alias("_n")), "_k")

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("cum__c") > rank, F.col("_x")))

    places = [(F.col("_n") - 1) * F.lit(float(q)) for q in qs]
    found = ranked.groupBy("_k", "_n").agg(
        *[value_at(F.floor(p)).alias(f"_lo{i}") for i, p in enumerate(places)],
        *[value_at(F.ceil(p)).alias(f"_hi{i}") for i, p in enumerate(places)])

    def between(i: int, place: Column) -> Column:
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        return F.when(lo == hi, lo).otherwise((F.ceil(place) - place) * lo + (place - F.floor(place)) * hi)

    return found.select("_k", *[between(i, p).alias(f"_q{i}") for i, p in enumerate(places)])


def quantile_frame(df: DataFrame, specs: dict) -> DataFrame:
    """One row of exact quantiles: ``specs`` maps an output name to (column, q or list of q).

    Results equal ``percentile`` (linear interpolation between closest ranks),
    with NaN left out like null. A column without values gives null. All columns
    share one pass over ``df``.
    """
    columns = sorted({c for c, _ in specs.values()})
    as_list = {name: list(q) if isinstance(q, (list, tuple)) else [q] for name, (_, q) in specs.items()}
    qs = sorted({q for wanted in as_list.values() for q in wanted})
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_k"), F.col(c).cast("double").alias("_x")) for i, c in enumerate(columns)])))
    found = _quantiles(values, qs)

    def pick(name: str) -> Column:
        column, q = specs[name]
        of_column = F.col("_k") == columns.index(column)
        picked = [F.max(F.when(of_column, F.col(f"_q{qs.index(v)}"))) for v in as_list[name]]
        return F.when(picked[0].isNotNull(), F.array(*picked)) if isinstance(q, (list, tuple)) else picked[0]

    return found.agg(*[pick(name).alias(name) for name in specs])


def grouped_quantiles(df: DataFrame, group: Sequence[str], col: str, names: dict, aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per ``group`` with ``aggs`` and exact quantiles of ``col``: ``names`` maps an output name to q.

    Results equal ``percentile`` per group, with NaN left out like null; a group
    without values has null. No task gathers the values of a whole group.
    """
    key = F.struct(*group).alias("_k")
    found = _quantiles(df.select(key, F.col(col).cast("double").alias("_x")), list(names.values()))
    groups = df.select(key, "*").groupBy("_k").agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    extra = [c for c in groups.columns if c not in ("_k", "_rows")]
    return groups.join(found, "_k", "left").select(
        *[F.col("_k")[g].alias(g) for g in group], *extra, *[F.col(f"_q{i}").alias(name) for i, name in enumerate(names)])

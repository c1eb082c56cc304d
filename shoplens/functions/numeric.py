"""Arithmetic helpers: safe ratios, rounding, whole days and epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """num / den as double, NULL when den is 0 or NULL (Spark's ANSI mode would raise)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num, den) -> Column:
    """100 * num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double") * F.lit(100.0), _col(den).cast("double"))


def ratio_or_zero(num, den) -> Column:
    """num / den, 0 when den is 0."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def round_half_even(c, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals with halves to even on the scaled value.

    ``rint(x * 10^d) / 10^d`` rounds the binary value the way NumPy does, so
    1.015 (stored as 1.01499...) becomes 1.01. Spark's ``round`` and
    ``bround`` on doubles go through the decimal string and give 1.02.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def money(c) -> Column:
    """A decimal money column as double for output."""
    return _col(c).cast("double")


def whole_days(start, end) -> Column:
    """Complete 24-hour spans from ``start`` to ``end`` (timestamps), as int.

    ``datediff`` counts midnights (a 26-hour gap would give 2); this takes the
    day field of the exact interval, i.e. floor(seconds / 86400) for forward gaps.
    """
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("int")


EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    c = _col(ts)
    return (c - F.expr(EPOCH_NTZ)).cast("interval second").cast("bigint")


def from_epoch_seconds(sec) -> Column:
    """Inverse of :func:`epoch_seconds`, giving a zone-less timestamp."""
    return F.expr(EPOCH_NTZ) + F.make_dt_interval(secs=_col(sec).cast("decimal(18,6)"))

"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(df: DataFrame) -> DataFrame:
    """Broadcast a one-row aggregate (a scalar computed from data) for a cross join."""
    return F.broadcast(df)

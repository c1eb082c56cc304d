"""Calendar fields derived from a zone-less timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def year_month(ts: Column) -> Column:
    """'yyyy-MM' of a timestamp or date."""
    return F.date_format(ts, "yyyy-MM")


def day_of_week(ts: Column) -> Column:
    """Monday 0 to Sunday 6 (``weekday``, not ``dayofweek`` which starts on Sunday)."""
    return F.weekday(ts)


def is_weekend(ts: Column) -> Column:
    return (F.weekday(ts) >= 5).cast("int")


def add_order_calendar(df: DataFrame, ts: str = "transaction_ts") -> DataFrame:
    """year, month, quarter, hour, year_month, day_of_week, day_of_week_name, is_weekend.

    All are null when the timestamp is null.
    """
    c = F.col(ts)
    return df.withColumns(
        {
            "year": F.year(c),
            "month": F.month(c),
            "quarter": F.quarter(c),
            "hour": F.hour(c),
            "year_month": year_month(c),
            "day_of_week": day_of_week(c),
            "day_of_week_name": F.date_format(c, "EEEE"),
            "is_weekend": is_weekend(c),
        }
    )


def add_session_calendar(df: DataFrame, ts: str = "session_start") -> DataFrame:
    """year, month, year_month, day_of_week, hour, is_weekend."""
    c = F.col(ts)
    return df.withColumns(
        {
            "year": F.year(c),
            "month": F.month(c),
            "year_month": year_month(c),
            "day_of_week": day_of_week(c),
            "hour": F.hour(c),
            "is_weekend": is_weekend(c),
        }
    )


# English weekday names, Monday first, as day_of_week numbers them.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

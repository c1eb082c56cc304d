"""Readers for the raw extracts.

Tables are Parquet (``<name>.parquet`` under a folder) or headed CSV. Every
reader applies the declared schema from :mod:`shoplens.sources.schemas`, so
column pruning and filters reach the scan and types never depend on the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.schemas import EVENT_TABLES, RAW_TABLES


def table_path(data_dir: str, table: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{table}.{fmt}")


def read_table(spark: SparkSession, data_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema."""
    schema = (RAW_TABLES | EVENT_TABLES)[table]
    path = table_path(data_dir, table, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv_table(spark, path, table)
    raise ValueError(f"unknown format {fmt!r}")


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a headed CSV extract of one of the five tables.

    Timestamps are zone-less and dates are ISO dates; a malformed value fails
    the read (FAILFAST) instead of becoming a silent null. Values keep their
    leading and trailing spaces: normalizing them is the cleaning step's job.
    """
    return (
        spark.read.schema((RAW_TABLES | EVENT_TABLES)[table])
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


class RawTables:
    """Lazy access to the five raw tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES or name in EVENT_TABLES:
            return read_table(self.spark, self.data_dir, name, self.fmt)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, self.fmt)

    def all(self) -> dict[str, DataFrame]:
        return {name: self.get(name) for name in RAW_TABLES}

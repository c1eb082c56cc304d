"""Writers: curated Parquet tables and headed CSV exports.

Output folders live under one shared *warehouse* folder. It is taken from the
session setting ``shoplens.warehouse.dir``, else from a ``shoplens`` folder
inside ``spark.checkpoint.dir`` (which a cluster points at shared storage).
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAREHOUSE_CONF = "shoplens.warehouse.dir"

BYTE_ORDER_MARK = "﻿"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    return conf or None


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for the tables that jobs write."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    cp = checkpoint_dir(spark)
    if cp:
        return os.path.join(cp, "shoplens")
    raise RuntimeError(
        f"no output folder: set {WAREHOUSE_CONF} or spark.checkpoint.dir to a shared folder"
    )


def output_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(warehouse_dir(spark), *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there; any other trouble in reading it is raised."""
    try:
        spark.read.text(path)
        return True
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def gather(df: DataFrame, column: str) -> DataFrame:
    """Bring rows with the same ``column`` together, in tasks of similar size."""
    return df.hint("rebalance", F.col(column))


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None, gathered: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, optionally partitioned.

    Rows of one partition are brought together first, in tasks of similar size, so
    each partition has few files and a large one is still written by many tasks.
    ``gathered`` says that the rows lie together already.
    """
    writer = (gather(df, partition_by) if partition_by and not gathered else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by :func:`write_parquet`, columns in ``schema`` order.

    Partition columns come back last in the file layout; selecting by the
    declared schema restores the column order and types.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_and_read(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder under ``path`` and read it back.

    Each call has a folder of its own, so a later or concurrent call leaves
    earlier results readable.
    """
    return _write_version(df, path, partition_by)[0]


def publish(df: DataFrame, path: str, partition_by: str | None = None, gathered: bool = False) -> DataFrame:
    """Write a new version of the table at ``path``, make it the current one and read it back."""
    result, folder = _write_version(df, path, partition_by, gathered)
    df.sparkSession.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("overwrite").text(f"{path}/_current")
    return result


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table written by :func:`publish`."""
    return spark.read.parquet(spark.read.text(f"{path}/_current").first()[0])


def _write_version(df: DataFrame, path: str, partition_by: str | None, gathered: bool = False) -> tuple[DataFrame, str]:
    folder = f"{path}/{uuid.uuid4().hex}"
    write_parquet(df, folder, partition_by, gathered)
    return read_back(df.sparkSession, folder, df.schema), folder


def export_csv(df: DataFrame, path: str, bom: bool = False, single_file: bool = True) -> None:
    """Write ``df`` as headed CSV in the folder ``path`` (overwriting).

    BI tools import a single file, so small aggregates are gathered into one
    part with ``coalesce(1)``. Exports with a row per customer grow with the
    data; with ``single_file=False`` every task writes its own headed part, so
    neither the write nor the stage before it runs in one task.
    With ``bom`` each file starts with a UTF-8 byte-order mark, which some
    spreadsheet tools need to detect the encoding; Spark has no such encoding,
    so the mark is prefixed to the first column's header name.
    """
    out = df
    if bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BYTE_ORDER_MARK + first)
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def csv_part_files(path: str) -> list[str]:
    """The data files of a CSV folder written by :func:`export_csv` (local paths)."""
    local = path[len("file:"):] if path.startswith("file:") else path
    return sorted(
        os.path.join(local, name)
        for name in os.listdir(local)
        if name.startswith("part-") and name.endswith(".csv")
    )


def count_written(spark: SparkSession, path: str) -> int:
    """Data rows in a headed CSV folder, read back through Spark."""
    return spark.read.option("header", True).csv(path).count()


def with_columns_as(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast and order ``df``'s columns to ``schema``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

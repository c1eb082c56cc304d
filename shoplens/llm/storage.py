"""Intermediate tables and row selection shared by the corpus operators."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.sources.sinks import checkpoint_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the cluster's shared checkpoint folder."""
    root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    What follows starts from files, so a lost executor repeats only the work
    after this point and several readers do not repeat the work before it.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps that nothing refers to any more.

    It notices them only when the driver's JVM collects garbage, which can be long
    after a large step has been stored and its files are of no more use. The
    session also holds on to its last query, so a small one goes first.
    """
    spark.range(1).count()
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def row_key(doc_id: str = "doc_id", text: str = "text") -> list:
    """Columns ``_id`` and ``_text_hash``, which tell rows apart even where ids repeat."""
    return [F.col(doc_id).alias("_id"), F.xxhash64(F.col(text)).alias("_text_hash")]


def _named(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_name``, the id as text and never null, so that a plain join on it keeps null ids."""
    return rows.withColumn("_name", F.coalesce(F.col("_id").cast("string"), F.lit("")))


def keep_one_each(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``docs`` named in ``keys`` (``_id``, ``_text_hash``), a repeated row once.

    Spark limits each key to one row per task before the shuffle, so a row that
    is repeated very often does not fill one task; the join then reuses the
    same partitioning.
    """
    rows = _named(docs.select(F.struct(*docs.columns).alias("_row"), *row_key()))
    once = Window.partitionBy("_name", "_text_hash").orderBy(F.lit(1))
    single = rows.withColumn("_n", F.row_number().over(once)).filter("_n = 1")
    return single.join(_named(keys).select("_name", "_text_hash"), ["_name", "_text_hash"], "left_semi").select("_row.*")


def drop_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``docs`` not named in ``keys`` (``_id``, ``_text_hash``)."""
    rows = _named(docs.select(F.struct(*docs.columns).alias("_row"), *row_key()))
    return rows.join(_named(keys).select("_name", "_text_hash"), ["_name", "_text_hash"], "left_anti").select("_row.*")

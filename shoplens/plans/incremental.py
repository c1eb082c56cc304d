"""Incremental tables: merging new order lines and shopper versions into stored tables.

Both tables are Parquet folders partitioned so that a merge rewrites only the
partitions its rows touch (order lines by month, shopper history by hash buckets
of the customer id that split as they fill). Which months hold a version of a line
is kept in an index beside the order lines, in such buckets too, so finding the
older versions of a small delivery does not read the keys of the whole table.
A merge

1. computes the new content of the touched partitions from the stored rows
   and the incoming rows (latest version wins, exact copies count once);
2. writes it to a staging folder of its own and notes it as pending;
3. replaces the touched partitions from the staging folder (dynamic partition
   overwrite), then appends the merge to a log with the highest ingestion
   time merged.

Merging the same rows twice gives the same table. Every merge first finishes
the replacement that a stopped run left pending, so a half-replaced partition
is completed before anything else reads it, and a staged copy is never used
after a later merge.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.calendar import add_order_calendar
from shoplens.operators.cleaning import (
    CURATED_LINE_COLUMNS,
    SHOPPER_COLUMNS,
    latest_lines,
    latest_version,
    normalize_shoppers,
    normalize_status,
)
from shoplens.sources.buckets import BUCKET_ROWS, Buckets
from shoplens.sources.sinks import path_exists, write_and_read

LINE_TABLE_COLUMNS = CURATED_LINE_COLUMNS + ["ingested_at"]


def _checksum(df: DataFrame) -> str:
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).cast("string").alias("h"),
    ).first()
    return f"{row['n']}-{(row['h'] or '0').replace('-', 'm')}"


def _log_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("merge_id", T.StringType()),
            T.StructField("rows", T.LongType()),
            T.StructField("max_ingested_at", T.TimestampNTZType()),
            T.StructField("staged", T.StringType()),
        ]
    )


def _entries(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    path = os.path.join(table_dir, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], _log_schema())
    return spark.read.schema(_log_schema()).parquet(path)


def merge_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merges applied to a table: merge_id, rows merged and the highest ingestion time."""
    return _entries(spark, table_dir, "_merges")


def _swap(spark, staged: str, data_dir: str, partition: str) -> None:
    """Replace the staged partitions, each written in few files."""
    rows = spark.read.parquet(staged).hint("rebalance", F.col(partition))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(data_dir)


def _finish(spark: SparkSession, table_dir: str, entry: tuple, partition: str) -> None:
    """Replace partitions from a staged copy and log the merge."""
    _swap(spark, entry[3], os.path.join(table_dir, "data"), partition)
    spark.createDataFrame([entry], _log_schema()).write.mode("append").parquet(os.path.join(table_dir, "_merges"))


def finish_pending(spark: SparkSession, table_dir: str, partition: str) -> None:
    """Complete the merge that a stopped run had staged but not fully put in place."""
    done = merge_log(spark, table_dir).select("staged")
    for entry in _entries(spark, table_dir, "_pending").join(done, "staged", "left_anti").select(*_log_schema().names).collect():
        _finish(spark, table_dir, tuple(entry), partition)


def _stored(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The rows in place, those of nulls that stand for an emptied partition included."""
    data_dir = os.path.join(table_dir, "data")
    if not path_exists(spark, data_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(data_dir)


def _without_blanks(stored: DataFrame, partition: str) -> DataFrame:
    return stored.filter(reduce(or_, (F.col(c).isNotNull() for c in stored.columns if c != partition)))


def _inside(partition: str, values: list):
    """Condition that a row lies in one of the partitions ``values``, null being one of its own."""
    named = [v for v in values if v is not None]
    inside = F.col(partition).isin(named) if named else F.lit(False)
    return inside | F.col(partition).isNull() if None in values else inside


def stage_merge(spark, table_dir, incoming, merge_id, rebuild, partition, schema, max_ts, touched=None) -> tuple:
    """Write the new content of the touched partitions and note it as pending.

    ``touched`` names the partitions to rebuild if they are more than those of the
    incoming rows, as a row can change its partition. A partition that loses all
    its rows keeps one row of nulls, because a replacement needs a row.
    """
    values = [r[0] for r in (incoming if touched is None else touched).select(partition).distinct().collect()]
    stored = _without_blanks(_stored(spark, table_dir, schema).filter(_inside(partition, values)), partition)
    staged = os.path.join(table_dir, "_staging", f"{merge_id}-{uuid.uuid4().hex}")
    rebuild(stored, incoming).write.parquet(staged)
    kept = {r[0] for r in spark.read.schema(schema).parquet(staged).select(partition).distinct().collect()}
    if emptied := [v for v in values if v not in kept]:
        blank = [tuple(v if c == partition else None for c in schema.names) for v in emptied]
        spark.createDataFrame(blank, schema).write.mode("append").parquet(staged)
    entry = (merge_id, incoming.count(), max_ts, staged)
    spark.createDataFrame([entry], _log_schema()).write.mode("append").parquet(os.path.join(table_dir, "_pending"))
    return entry


def _merge_buckets(spark, table_dir, incoming, merge_id, rebuild, key, schema, max_ts, bucket_rows) -> None:
    """Merge rows into a table in hash buckets of the column ``key``, splitting buckets that grow too large."""
    stored = _stored(spark, table_dir, schema)
    buckets = Buckets.stored_in(stored)
    placed = incoming.withColumn("bucket", buckets.holding(key))
    rows = {r["bucket"]: r["count"] for r in placed.groupBy("bucket").count().collect()}
    for r in stored.filter(_inside("bucket", list(rows))).groupBy("bucket").count().collect():
        rows[r["bucket"]] += r["count"]
    after = buckets.split(rows, bucket_rows)

    def rebuild_buckets(old, new):
        return rebuild(old.drop("bucket"), new.drop("bucket")).withColumn("bucket", after.holding(key)).select(*schema.names)

    _finish(spark, table_dir, stage_merge(spark, table_dir, placed, merge_id, rebuild_buckets, "bucket", schema, max_ts), "bucket")


# ---------------------------------------------------------------- order lines

def _line_schema() -> T.StructType:
    fields = {
        "transaction_id": T.LongType(), "line_no": T.IntegerType(), "customer_id": T.LongType(),
        "product_id": T.LongType(), "transaction_ts": T.TimestampNTZType(), "quantity": T.IntegerType(),
        "unit_price": T.DecimalType(18, 2), "total_amount": T.DecimalType(18, 2),
        "discount_applied": T.IntegerType(), "status": T.StringType(), "payment_method": T.StringType(),
        "shipping_cost": T.DecimalType(18, 2), "year": T.IntegerType(), "month": T.IntegerType(),
        "quarter": T.IntegerType(), "hour": T.IntegerType(), "year_month": T.StringType(),
        "day_of_week": T.IntegerType(), "day_of_week_name": T.StringType(), "is_weekend": T.IntegerType(),
        "ingested_at": T.TimestampNTZType(),
    }
    return T.StructType([T.StructField(c, fields[c]) for c in LINE_TABLE_COLUMNS])


def curate_for_merge(raw_lines: DataFrame) -> DataFrame:
    """Current versions of raw lines in the stored layout (curated columns plus ingested_at)."""
    cur = latest_lines(raw_lines).withColumn("status", normalize_status(F.col("status")))
    return add_order_calendar(cur).select(*LINE_TABLE_COLUMNS)


def merge_order_lines(spark: SparkSession, table_dir: str, raw_lines: DataFrame, bucket_rows: int = BUCKET_ROWS) -> None:
    """Merge raw order lines into the curated lines table at ``table_dir``.

    ``bucket_rows`` bounds the buckets of the index of months.
    """
    finish_pending(spark, table_dir, "year_month")
    merge_id = _checksum(raw_lines)
    if merge_log(spark, table_dir).filter(F.col("merge_id") == merge_id).limit(1).count():
        return
    _finish(spark, table_dir, stage_order_lines(spark, table_dir, raw_lines, merge_id, bucket_rows), "year_month")


def stage_order_lines(spark: SparkSession, table_dir: str, raw_lines: DataFrame, merge_id: str,
                      bucket_rows: int = BUCKET_ROWS) -> tuple:
    """The first half of a merge of order lines: everything but the replacement."""
    max_ts = raw_lines.agg(F.max("ingested_at")).first()[0]
    incoming = curate_for_merge(raw_lines)

    every = add_order_calendar(raw_lines.withColumn("status", normalize_status(F.col("status")))).select(*LINE_TABLE_COLUMNS)

    def rebuild(stored, new):  # from all raw versions, so that whole rows are compared and shuffled once
        return latest_version(stored.unionByName(every), ["transaction_id", "line_no"], "ingested_at")

    months = _index_months(spark, table_dir, incoming, merge_id, max_ts, bucket_rows)
    return stage_merge(spark, table_dir, incoming, merge_id, rebuild, "year_month", _line_schema(), max_ts, months)


def _index_months(spark, table_dir, lines, merge_id, max_ts, bucket_rows) -> DataFrame:
    """Note the months of ``lines`` in the index and return all months that hold a version of one of them.

    The index is written before the lines. It may name months that a line has left
    or, after a stop, not reached yet; they are then rebuilt without need, but no
    version is ever missed. A table without an index gets one from its stored lines.
    """
    index_dir = os.path.join(table_dir, "_months")
    schema = T.StructType([T.StructField("line", T.LongType()), T.StructField("year_month", T.StringType()),
                           T.StructField("bucket", T.StringType())])

    def entries(of: DataFrame) -> DataFrame:
        return of.select(F.xxhash64("transaction_id", "line_no").alias("line"), "year_month").distinct()

    def rebuild(stored, new):
        return stored.unionByName(new).distinct()

    finish_pending(spark, index_dir, "bucket")
    new = write_and_read(entries(lines), os.path.join(index_dir, "_new"))
    known = new
    if not path_exists(spark, os.path.join(index_dir, "data")):
        known = entries(_without_blanks(_stored(spark, table_dir, _line_schema()), "year_month")).unionByName(new).distinct()
    _merge_buckets(spark, index_dir, known, merge_id, rebuild, "line", schema, max_ts, bucket_rows)
    index = _stored(spark, index_dir, schema)
    used = [r[0] for r in new.select(Buckets.stored_in(index).holding("line")).distinct().collect()]
    return index.filter(_inside("bucket", used)).join(new.select("line"), "line", "left_semi").select("year_month")


def read_order_lines_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged curated lines table, stored columns in order."""
    lines = spark.read.schema(_line_schema()).parquet(os.path.join(table_dir, "data")).select(*LINE_TABLE_COLUMNS)
    return lines.filter("transaction_id IS NOT NULL OR line_no IS NOT NULL OR ingested_at IS NOT NULL")


# ---------------------------------------------------------------- shopper history

HISTORY_COLUMNS = ["customer_id", "valid_from", "valid_to", "is_current"] + [
    c for c in SHOPPER_COLUMNS if c not in ("customer_id", "updated_at")
]


def _history_schema() -> T.StructType:
    types = {
        "customer_id": T.LongType(), "valid_from": T.TimestampNTZType(), "valid_to": T.TimestampNTZType(),
        "is_current": T.BooleanType(), "signup_date": T.DateType(), "age": T.IntegerType(),
        "gender": T.StringType(), "country": T.StringType(), "segment": T.StringType(),
        "is_churned": T.IntegerType(), "lifetime_value": T.DecimalType(18, 2), "email_opt_in": T.IntegerType(),
        "has_app": T.IntegerType(), "bucket": T.StringType(),
    }
    return T.StructType([T.StructField(c, types[c]) for c in HISTORY_COLUMNS + ["bucket"]])


def shopper_versions(raw_shoppers: DataFrame) -> DataFrame:
    """Distinct (customer_id, updated_at) versions, normalized, as (customer_id, valid_from, ...)."""
    v = normalize_shoppers(raw_shoppers.dropDuplicates(["customer_id", "updated_at"]))
    return v.withColumnRenamed("updated_at", "valid_from")


def close_versions(versions: DataFrame) -> DataFrame:
    """valid_to is the customer's next later version; the latest is current.

    The window runs per customer, whose version count is small.
    """
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    out = versions.withColumn("valid_to", F.lead("valid_from").over(w))
    return out.withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS)


def merge_shopper_versions(spark: SparkSession, table_dir: str, raw_shoppers: DataFrame, bucket_rows: int = BUCKET_ROWS) -> None:
    """Merge shopper records into the history table, closing superseded versions.

    A bucket of more than ``bucket_rows`` versions is split.
    """
    finish_pending(spark, table_dir, "bucket")
    merge_id = _checksum(raw_shoppers)
    if merge_log(spark, table_dir).filter(F.col("merge_id") == merge_id).limit(1).count():
        return
    max_ts = raw_shoppers.agg(F.max("updated_at")).first()[0]

    def rebuild(stored, new):
        cols = [c for c in HISTORY_COLUMNS if c not in ("valid_to", "is_current")]
        both = stored.select(*cols).unionByName(new.select(*cols))
        return close_versions(both.dropDuplicates(["customer_id", "valid_from"]))

    _merge_buckets(spark, table_dir, shopper_versions(raw_shoppers), merge_id, rebuild, "customer_id", _history_schema(), max_ts,
                   bucket_rows)


def rebuild_shopper_history(raw_shoppers: DataFrame) -> DataFrame:
    """The whole history computed from scratch (the reference for merges)."""
    return close_versions(shopper_versions(raw_shoppers))


def read_shopper_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The shopper history table with validity intervals."""
    history = spark.read.schema(_history_schema()).parquet(os.path.join(table_dir, "data")).select(*HISTORY_COLUMNS)
    return history.filter("customer_id IS NOT NULL OR valid_from IS NOT NULL")

"""Merges give the same tables as a rebuild and are idempotent."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from shoplens.operators.cleaning import CURATED_LINE_COLUMNS, curate_lines
from shoplens.plans import incremental
from shoplens.sources.raw import read_table
from shoplens.sources.sinks import output_path


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_order_line_merges_equal_a_full_load(spark, odd):
    raw = read_table(spark, odd, "order_lines")
    want = _rows(curate_lines(raw), CURATED_LINE_COLUMNS)
    for t in ["2023-06-01 00:00:00", "2024-11-15 12:00:00"]:
        table = output_path(spark, "tests", "lines", uuid.uuid4().hex)
        cut = F.lit(t).cast("timestamp_ntz")
        incremental.merge_order_lines(spark, table, raw.filter(F.col("ingested_at") <= cut))
        later = raw.filter(F.col("ingested_at") > cut)
        incremental.merge_order_lines(spark, table, later)
        incremental.merge_order_lines(spark, table, later)
        got = incremental.read_order_lines_table(spark, table)
        assert _rows(got, CURATED_LINE_COLUMNS) == want
        log = incremental.merge_log(spark, table).collect()
        assert len(log) == 2
        assert max(r["max_ingested_at"] for r in log) == raw.agg(F.max("ingested_at")).first()[0]


def test_stopped_merge_is_finished_before_the_next(spark, odd):
    raw = read_table(spark, odd, "order_lines")
    table = output_path(spark, "tests", "lines", uuid.uuid4().hex)
    part = F.pmod("transaction_id", F.lit(3))
    first, second, third = (raw.filter(part.eqNullSafe(F.lit(i)) if i else part.isNull() | (part == 0)) for i in range(3))
    incremental.merge_order_lines(spark, table, first)
    # The second merge stops before its replacement; the third runs, then the second is tried again.
    incremental.stage_order_lines(spark, table, second, incremental._checksum(second))
    incremental.merge_order_lines(spark, table, third)
    incremental.merge_order_lines(spark, table, second)
    got = incremental.read_order_lines_table(spark, table)
    assert _rows(got, CURATED_LINE_COLUMNS) == _rows(curate_lines(raw), CURATED_LINE_COLUMNS)


def test_a_line_that_changes_its_month_leaves_no_old_version(spark, odd):
    raw = read_table(spark, odd, "order_lines").filter("transaction_id IS NOT NULL")
    line = raw.filter("transaction_ts IS NOT NULL").limit(1)
    later = line.withColumns({"transaction_ts": F.lit(None).cast("timestamp_ntz"),
                              "ingested_at": F.col("ingested_at") + F.expr("INTERVAL 1 DAY")})
    table = output_path(spark, "tests", "lines", uuid.uuid4().hex)
    incremental.merge_order_lines(spark, table, line)
    incremental.merge_order_lines(spark, table, later)
    got = incremental.read_order_lines_table(spark, table).collect()
    assert len(got) == 1 and got[0]["transaction_ts"] is None


def test_a_damaged_table_is_not_taken_for_a_new_one(spark, odd, tmp_path):
    (tmp_path / "data").mkdir()
    (tmp_path / "data" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        incremental.merge_order_lines(spark, str(tmp_path), read_table(spark, odd, "order_lines").limit(5))


def test_shopper_history_merge_equals_rebuild(spark, odd):
    raw = read_table(spark, odd, "shoppers")
    cols = incremental.HISTORY_COLUMNS
    want = _rows(incremental.rebuild_shopper_history(raw), cols)
    table = output_path(spark, "tests", "history", uuid.uuid4().hex)
    cut = F.lit("2024-03-01 00:00:00").cast("timestamp_ntz")
    incremental.merge_shopper_versions(spark, table, raw.filter(F.col("updated_at") <= cut))
    incremental.merge_shopper_versions(spark, table, raw.filter(F.col("updated_at") > cut))
    got = incremental.read_shopper_history(spark, table)
    assert _rows(got, cols) == want
    current = got.filter("is_current").groupBy("customer_id").count().filter("count > 1").count()
    assert current == 0


def _files_by_bucket(table):
    data = os.path.join(table, "data")
    return {name: set(os.listdir(os.path.join(data, name))) for name in os.listdir(data) if name.startswith("bucket=")}


def test_full_history_buckets_split_and_a_small_merge_rewrites_few(spark, odd):
    raw = read_table(spark, odd, "shoppers")
    table = output_path(spark, "tests", "history", uuid.uuid4().hex)
    one = raw.filter("customer_id IS NOT NULL").orderBy("customer_id").limit(1).collect()
    later = spark.createDataFrame(one, raw.schema).withColumn("updated_at", F.lit("2031-01-01").cast("timestamp_ntz"))
    half = F.pmod(F.xxhash64("customer_id", "updated_at"), F.lit(2)) == 0
    for part in (raw.filter(half), raw.filter(~half)):
        incremental.merge_shopper_versions(spark, table, part, bucket_rows=20)
    before = _files_by_bucket(table)
    assert len(before) > 4
    incremental.merge_shopper_versions(spark, table, later, bucket_rows=20)
    after = _files_by_bucket(table)
    assert sum(before[name] != after[name] for name in before) == 1
    want = incremental.rebuild_shopper_history(raw.unionByName(later))
    cols = incremental.HISTORY_COLUMNS
    assert sorted(map(str, _rows(incremental.read_shopper_history(spark, table), cols))) == sorted(map(str, _rows(want, cols)))


def test_a_small_delivery_reads_few_buckets_of_the_month_index(spark, odd):
    raw = read_table(spark, odd, "order_lines")
    table = output_path(spark, "tests", "lines", uuid.uuid4().hex)
    incremental.merge_order_lines(spark, table, raw, bucket_rows=50)
    before = _files_by_bucket(os.path.join(table, "_months"))
    assert len(before) > 4
    line = raw.filter("transaction_id IS NOT NULL AND year(transaction_ts) = 2023").orderBy("transaction_id", "line_no").limit(1)
    moved = spark.createDataFrame(line.collect(), raw.schema).withColumns({
        "transaction_ts": F.lit("2030-05-01").cast("timestamp_ntz"), "ingested_at": F.lit("2031-01-01").cast("timestamp_ntz")})
    incremental.merge_order_lines(spark, table, moved, bucket_rows=50)
    after = _files_by_bucket(os.path.join(table, "_months"))
    assert sum(before[name] != after[name] for name in before) == 1
    got = incremental.read_order_lines_table(spark, table)
    want = curate_lines(raw.unionByName(moved))
    assert sorted(map(str, _rows(got, CURATED_LINE_COLUMNS))) == sorted(map(str, _rows(want, CURATED_LINE_COLUMNS)))

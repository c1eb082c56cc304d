"""Readers and writers round-trip; plans stay JVM-side and push filters to the scan."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from shoplens.functions.calendar import add_order_calendar
from shoplens.operators import approx, cleaning, customers, evaluation, products, wide
from shoplens.plans import audits, preparation, rfm, sales
from shoplens.plans.common import Inputs
from shoplens.sources import raw, sinks
from shoplens.sources.schemas import RAW_TABLES


def test_csv_export_in_parallel_parts_keeps_every_row(spark):
    df = spark.range(0, 1000, numPartitions=4).select(F.col("id").alias("customer_id"), (F.col("id") % 7).alias("r"))
    path = sinks.output_path(spark, "tests", "csv_parts", uuid.uuid4().hex)
    sinks.export_csv(df, path, bom=True, single_file=False)
    files = sinks.csv_part_files(path)
    assert len(files) > 1
    for name in files:
        with open(name, "rb") as fh:
            assert fh.readline() == "﻿customer_id,r\n".encode("utf-8")
    back = spark.read.option("header", True).csv(path)
    assert back.count() == 1000
    assert sorted(int(r[0]) for r in back.collect()) == list(range(1000))


def test_csv_tables_read_with_declared_schema(spark, sf001):
    src = raw.read_table(spark, sf001, "order_lines")
    path = sinks.output_path(spark, "tests", "raw_csv", uuid.uuid4().hex)
    (src.write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = raw.read_csv_table(spark, path, "order_lines")
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_parquet_write_and_read_back_keeps_order_and_types(spark, sf001):
    lines = Inputs(spark, sf001).lines
    path = sinks.output_path(spark, "tests", "lines", uuid.uuid4().hex)
    back = sinks.write_and_read(lines, path, "year_month")
    assert back.schema == lines.schema
    assert back.count() == lines.count()
    (version,) = os.listdir(path)
    assert any(name.startswith("year_month=") for name in os.listdir(os.path.join(path, version)))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_plans(spark, sf001):
    for job in (sales.monthly_sales, rfm.rfm_segments, audits.describe_numeric):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    done = Inputs(spark, sf001).done()
    plan = _plan(done.select("year_month", "total_amount"))
    assert "PushedFilters" in plan and "transaction_ts" in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "payment_method" not in scan and "shipping_cost" not in scan


def test_roc_and_auc_plans_have_no_single_task_stage(spark):
    scores = spark.range(0, 2000).select(
        F.lit("m").alias("model"), (F.col("id") % 2).cast("int").alias("label"),
        ((F.col("id") * 7919) % 1000 / 1000.0).alias("p"), F.lit(1).alias("prediction"),
    )
    for df in (evaluation.roc_points(scores), evaluation.auc(scores)):
        assert "SinglePartition" not in _plan(df)


def test_lines_of_a_large_customer_are_split_in_joins(spark, sf001):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        inp = Inputs(spark, sf001)
        for df in (wide.attach_shoppers(inp.lines, inp.stored("shoppers")), customers.first_purchase_cohort(inp.done())):
            df.collect()
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def test_approximate_aggregates_are_close(spark, sf001):
    inp = Inputs(spark, sf001)
    est = {r["year_month"]: r for r in approx.approx_monthly_buyers(inp.done(), inp.sessions).collect()}
    exact_b = {r[0]: r[1] for r in inp.done().groupBy("year_month").agg(F.countDistinct("customer_id")).collect()}
    ok = sum(1 for m, n in exact_b.items() if abs(est[m]["buyers"] - n) <= 0.05 * n)
    assert ok >= 0.95 * len(exact_b)
    lines = products.with_product(inp.done(require_ts=False), inp.products)
    q = approx.approx_amount_quantiles(lines).collect()
    amounts = {}
    for r in lines.select("category", F.col("total_amount").cast("double").alias("x")).collect():
        amounts.setdefault(r["category"], []).append(r["x"])
    for r in q:
        xs = sorted(amounts[r["category"]])
        n = len(xs)
        lo = sum(1 for x in xs if x < r["value"])
        hi = sum(1 for x in xs if x <= r["value"])
        target = r["q"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_results_stay_readable_after_a_later_call(spark, sf001, odd):
    first = preparation.load_shoppers(spark, sf001)
    n = first.count()
    second = preparation.load_shoppers(spark, odd)
    assert first.count() == n
    assert sinks.read_published(spark, sinks.output_path(spark, "curated", "shoppers")).count() == second.count()


def test_jobs_can_start_from_curated_tables(spark, sf001):
    want = sorted(map(tuple, sales.monthly_sales(spark, sf001).collect()))
    preparation.load_order_lines(spark, sf001)
    spark.conf.set("shoplens.inputs", "curated")
    try:
        assert sorted(map(tuple, sales.monthly_sales(spark, sf001).collect())) == want
    finally:
        spark.conf.unset("shoplens.inputs")


def write_made_up_tables(spark, folder, products):
    """Raw tables made up for a test: 40 lines and sessions over two months, each sent twice, and the given product ids."""
    time = F.expr("timestamp_ntz'2024-01-20 10:00:00' + make_interval(0, 0, 0, CAST(id % 20 AS int))")
    given = {"transaction_id": F.col("id"), "line_no": F.lit(1), "session_id": F.col("id"), "review_id": F.col("id"),
             "customer_id": F.col("id") % 5, "transaction_ts": time, "session_start": time, "ingested_at": time,
             "updated_at": time, "category": F.lit("Toys")}
    for name, schema in RAW_TABLES.items():
        rows = spark.range(40).union(spark.range(40)).withColumn("product_id", F.col("id") % 2)
        if name == "products":
            rows = spark.createDataFrame([(p, p) for p in products], "id long, product_id long")
        columns = given | {"product_id": F.col("product_id")}
        rows.select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]).write.parquet(
            raw.table_path(folder, name))


def test_prepared_lines_and_sessions_are_the_clean_ones(spark, tmp_path):
    for name, listed in (("once", [0, 1]), ("twice", [0, 0, 1])):
        folder = str(tmp_path / name)
        write_made_up_tables(spark, folder, listed)
        preparation.curate_retail_tables(spark, folder)
        inp = Inputs(spark, folder)
        wide_lines = sinks.read_published(spark, inp.out("wide", "transactions"))
        assert wide_lines.count() == (40 if name == "once" else 60)
        for table, clean in (("order_lines", inp.lines), ("web_sessions", inp.sessions)):
            stored = sinks.read_published(spark, inp.out("curated", table)).select(*clean.columns)
            assert stored.count() == 40
            assert stored.exceptAll(clean).isEmpty()


def test_calendar_fields_do_not_move_with_the_rows(spark, odd):
    lines = cleaning.current_lines(Inputs(spark, odd).raw.order_lines)
    df = preparation.by_month(lines, "transaction_ts", add_order_calendar, cleaning.CURATED_LINE_COLUMNS)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    before, moved = plan.split("RebalancePartitions")
    assert "weekday(" in before and "weekday(" not in moved

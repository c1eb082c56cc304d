"""Preparation jobs: clean the raw extracts and build the curated and wide tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.calendar import add_order_calendar, add_session_calendar, year_month
from shoplens.operators import cleaning, wide
from shoplens.operators.quality import exact_copies
from shoplens.plans.common import TABLES_SQL, Inputs
from shoplens.sources.schemas import RAW_TABLES
from shoplens.sources.sinks import gather, output_path, publish, write_and_read, write_parquet
from shoplens.sources.versions import VersionedTable


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every order line with calendar fields, written partitioned by month.

    Also writes a load report (exact copies, superseded versions, orphan
    customer and product ids, none of them dropped) beside the table.
    """
    inp = Inputs(spark, data_dir)
    write_parquet(line_load_report(inp), inp.out("curated", "order_lines_report"))
    return publish(inp.lines, inp.out("curated", "order_lines"), "year_month")


def expire_table_versions(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Publish the curated lines after every month of deliveries; only the newest ``keep`` versions stay on disk.

    A delivery changes few months of sales, so only these are written anew. One row
    per version that is left, with the month of its run, its lines and their
    completed sales.
    """
    raw = Inputs(spark, data_dir).raw.order_lines
    month = F.date_format("ingested_at", "yyyy-MM")
    path = output_path(spark, "versions", uuid.uuid4().hex)
    table = VersionedTable(spark, f"{path}/order_lines", keep)
    replaced = write_and_read(cleaning.replaced_lines(raw, month), f"{path}/replaced")
    for label in [r[0] for r in raw.select(month.alias("month")).distinct().orderBy("month").collect()]:
        table.publish_changes(cleaning.curate_lines(raw.filter(month == label)),
                              replaced.filter(F.col("delivery") == label).drop("delivery"), label, "year_month")
    done = F.when(F.col("status") == "completed", F.col("total_amount")).otherwise(F.lit(0))
    left = table.versions()
    return reduce(DataFrame.unionByName, [
        table.read(number).agg(
            F.lit(number).cast("int").alias("version"), F.lit(label).alias("year_month"), F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum(done), F.lit(0)).cast("decimal(18,2)").alias("gmv"), F.lit(number == left[-1][0]).alias("is_current"))
        for number, label, _ in left])


def line_load_report(inp: Inputs) -> DataFrame:
    """Rows read, exact copies, superseded versions and orphan ids of the raw order lines."""
    copies = cleaning.line_copy_report(inp.raw.order_lines)
    lines = inp.raw.order_lines
    cust = lines.select("customer_id").filter("customer_id IS NOT NULL").distinct()
    prod = lines.select("product_id").filter("product_id IS NOT NULL").distinct()
    orphan_c = cust.join(inp.raw.shoppers.select("customer_id"), "customer_id", "left_anti").agg(
        F.count(F.lit(1)).alias("orphan_customer_ids")
    )
    orphan_p = prod.join(inp.raw.products.select("product_id"), "product_id", "left_anti").agg(
        F.count(F.lit(1)).alias("orphan_product_ids")
    )
    return copies.crossJoin(orphan_c).crossJoin(orphan_p)


def load_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current record per customer with normalized country and gender, written as the clean table."""
    inp = Inputs(spark, data_dir)
    write_parquet(shopper_load_report(inp), inp.out("curated", "shoppers_report"))
    return publish(inp.shoppers, inp.out("curated", "shoppers"))


def shopper_load_report(inp: Inputs) -> DataFrame:
    """Rows read, exact copies and superseded versions of the raw shopper records."""
    raw = inp.raw.shoppers
    versions = raw.groupBy("customer_id", "updated_at").agg(F.count(F.lit(1)).alias("n"))
    per = versions.groupBy("customer_id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("v"))
    return per.agg(
        F.sum("rows").cast("bigint").alias("rows_read"),
        (F.sum("rows") - F.sum("v")).cast("bigint").alias("exact_copies"),
        (F.sum("v") - F.count(F.lit(1))).cast("bigint").alias("superseded"),
    )


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with one consistent spelling per category, written as the clean table."""
    inp = Inputs(spark, data_dir)
    return publish(inp.products, inp.out("curated", "products"))


def load_web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated sessions with normalized device and calendar fields, partitioned by month."""
    inp = Inputs(spark, data_dir)
    return publish(inp.sessions, inp.out("curated", "web_sessions"), "year_month")


def transactions_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines with every shopper and product attribute, written partitioned by month."""
    inp = Inputs(spark, data_dir)
    df = wide.transactions_wide(inp.lines, inp.stored("shoppers"), inp.stored("products"))
    return publish(df, inp.out("wide", "transactions"), "year_month")


def sessions_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated sessions with every shopper attribute, written partitioned by month."""
    inp = Inputs(spark, data_dir)
    df = wide.sessions_wide(inp.sessions, inp.stored("shoppers"))
    return publish(df, inp.out("wide", "sessions"), "year_month")


def reviews_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated reviews with shopper segment and country and product category, brand and price, written."""
    inp = Inputs(spark, data_dir)
    df = wide.reviews_wide(inp.reviews, inp.stored("shoppers"), inp.stored("products"))
    return publish(df, inp.out("wide", "reviews"))


def load_report(inp: Inputs, audit: DataFrame | None = None) -> DataFrame:
    """Rows read, exact copies, superseded versions and rows written per raw table.

    With a written quality ``audit`` the exact-copy counts are taken from it
    (tables without copies have no row there) instead of grouping every raw
    table by all its columns a second time.
    """
    parts = []
    for name in RAW_TABLES:
        raw = inp.raw.get(name)
        rows = raw.agg(F.count(F.lit(1)).alias("rows_read"))
        if audit is None:
            copies = exact_copies(raw).withColumnRenamed("duplicate_rows", "exact_copies")
        else:
            copies = audit.filter((F.col("table_name") == name) & (F.col("check") == "exact_copy")).agg(
                F.coalesce(F.sum("problems"), F.lit(0)).cast("bigint").alias("exact_copies")
            )
        if name == "shoppers":
            sup = shopper_load_report(inp).select("superseded")
        elif name == "order_lines":
            sup = cleaning.line_copy_report(raw).select("superseded")
        else:
            sup = inp.spark.range(1).select(F.lit(0).cast("bigint").alias("superseded"))
        parts.append(
            rows.crossJoin(copies).crossJoin(sup).select(
                F.lit(name).alias("table_name"),
                "rows_read",
                "exact_copies",
                "superseded",
                (F.col("rows_read") - F.col("exact_copies") - F.col("superseded")).alias("rows_written"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def by_month(df: DataFrame, time: str, calendar: Callable[[DataFrame], DataFrame], columns: list[str]) -> DataFrame:
    """``columns`` of ``df`` with the rows of a month together; ``calendar`` adds its fields after the rows have moved."""
    return calendar(gather(df.withColumn("year_month", year_month(F.col(time))), "year_month")).select(*columns)


def curate_retail_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole preparation job: clean tables, wide tables and the quality audit, plus a load report.

    The wide tables are built from the stored shoppers and products. They hold
    every clean line and session, month by month, so these tables are taken from
    them: no row is cleaned or moved to its month twice.
    """
    from shoplens.plans.audits import quality_audit_of

    inp = Inputs(spark, data_dir)
    shoppers = publish(inp.shoppers, inp.out("curated", "shoppers"))
    products = publish(inp.products, inp.out("curated", "products"))
    sold = publish(
        by_month(wide.transactions_wide(cleaning.current_lines(inp.raw.order_lines), shoppers, products), "transaction_ts",
                 add_order_calendar, [*cleaning.CURATED_LINE_COLUMNS, *wide.SHOPPER_ATTRIBUTES, *wide.PRODUCT_ATTRIBUTES]),
        inp.out("wide", "transactions"), "year_month", gathered=True)
    visits = publish(
        by_month(wide.sessions_wide(cleaning.current_sessions(inp.raw.web_sessions), shoppers), "session_start",
                 add_session_calendar, [*cleaning.CURATED_SESSION_COLUMNS, *wide.SHOPPER_ATTRIBUTES]),
        inp.out("wide", "sessions"), "year_month", gathered=True)
    # A product listed twice repeats its lines in the wide table, so the clean lines are then made on their own.
    listed_once = products.groupBy("product_id").count().filter("count > 1").isEmpty()
    lines = sold.select(*cleaning.CURATED_LINE_COLUMNS) if listed_once else inp.lines
    publish(lines, inp.out("curated", "order_lines"), "year_month", gathered=listed_once)
    publish(visits.select(*cleaning.CURATED_SESSION_COLUMNS), inp.out("curated", "web_sessions"), "year_month", gathered=True)
    publish(wide.reviews_wide(inp.reviews, shoppers, products), inp.out("wide", "reviews"))
    audit = write_and_read(quality_audit_of(inp), inp.out("audit", "data_quality"))
    report = load_report(inp, audit)
    return publish(report, inp.out("curated", "load_report"))


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

_SHOPPER_ATTRS = ", ".join(f"s.{c}" for c in wide.SHOPPER_ATTRIBUTES)
_PRODUCT_ATTRS = ", ".join(f"p.{c}" for c in wide.PRODUCT_ATTRIBUTES)

LOAD_ORDER_LINES_SQL = TABLES_SQL + "SELECT * FROM cur"

LOAD_SHOPPERS_SQL = TABLES_SQL + "SELECT * FROM shop"

LOAD_PRODUCTS_SQL = TABLES_SQL + "SELECT * FROM prod"

LOAD_WEB_SESSIONS_SQL = TABLES_SQL + "SELECT * FROM sess"

TRANSACTIONS_WIDE_SQL = TABLES_SQL + f"""
SELECT c.*, {_SHOPPER_ATTRS}, {_PRODUCT_ATTRS}
FROM cur c LEFT JOIN shop s ON c.customer_id = s.customer_id LEFT JOIN prod p ON c.product_id = p.product_id
"""

SESSIONS_WIDE_SQL = TABLES_SQL + f"""
SELECT x.*, {_SHOPPER_ATTRS} FROM sess x LEFT JOIN shop s ON x.customer_id = s.customer_id
"""

REVIEWS_WIDE_SQL = TABLES_SQL + """
SELECT r.*, s.segment, s.country, p.category, p.brand, p.price
FROM rev r LEFT JOIN shop s ON r.customer_id = s.customer_id LEFT JOIN prod p ON r.product_id = p.product_id
"""


def _load_row(table: str, superseded: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, count(*) AS rows_read, "
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d) AS exact_copies, "
        f"CAST({superseded} AS BIGINT) AS superseded FROM {table}"
    )


CURATE_RETAIL_TABLES_SQL = "WITH r AS (\n" + "\nUNION ALL\n".join(
    [
        _load_row("shoppers", "(SELECT count(*) FROM (SELECT DISTINCT customer_id, updated_at FROM shoppers) v)"
                              " - (SELECT count(DISTINCT customer_id) FROM shoppers)"),
        _load_row("products", "0"),
        _load_row("order_lines", "(SELECT count(*) FROM (SELECT DISTINCT transaction_id, line_no, ingested_at "
                                 "FROM order_lines) v) - (SELECT count(*) FROM (SELECT DISTINCT transaction_id, "
                                 "line_no FROM order_lines) k)"),
        _load_row("web_sessions", "0"),
        _load_row("reviews", "0"),
    ]
) + """
)
SELECT table_name, rows_read, exact_copies, superseded, rows_read - exact_copies - superseded AS rows_written FROM r
"""

EXPIRE_TABLE_VERSIONS_SQL = """
WITH months AS (
    SELECT *, CAST(row_number() OVER (ORDER BY year_month) AS INTEGER) AS version
    FROM (SELECT DISTINCT strftime(ingested_at, '%Y-%m') AS year_month FROM order_lines)),
newest AS (SELECT * FROM months ORDER BY version DESC LIMIT 3),
lines AS (
    SELECT version, year_month, total_amount, lower(trim(status)) AS status,
           row_number() OVER (PARTITION BY version, transaction_id, line_no ORDER BY ingested_at DESC) AS place
    FROM newest JOIN order_lines ON strftime(ingested_at, '%Y-%m') <= year_month)
SELECT version, year_month, count(*) AS lines,
       CAST(coalesce(sum(total_amount) FILTER (status = 'completed'), 0) AS DECIMAL(18,2)) AS gmv,
       version = (SELECT max(version) FROM months) AS is_current
FROM lines WHERE place = 1 GROUP BY version, year_month
"""

"""Cleaning: current versions, normalized labels and calendar fields.

The raw extracts carry exact copies and several versions of a record. These
operators reduce each table to its current rows without deleting anything
else: orphans, impossible values and nulls are kept as read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import add_order_calendar, add_session_calendar

LINE_KEY = ("transaction_id", "line_no")

CURATED_LINE_COLUMNS = [
    "transaction_id", "line_no", "customer_id", "product_id", "transaction_ts", "quantity",
    "unit_price", "total_amount", "discount_applied", "status", "payment_method",
    "shipping_cost", "year", "month", "quarter", "hour", "year_month", "day_of_week",
    "day_of_week_name", "is_weekend",
]

CURATED_SESSION_COLUMNS = [
    "session_id", "customer_id", "session_start", "device", "channel", "duration_seconds",
    "pages_viewed", "converted", "bounced", "cart_additions", "year", "month", "year_month",
    "day_of_week", "hour", "is_weekend",
]

SHOPPER_COLUMNS = [
    "customer_id", "signup_date", "age", "gender", "country", "segment", "is_churned",
    "lifetime_value", "email_opt_in", "has_app", "updated_at",
]


def latest_version(df: DataFrame, key, version: str) -> DataFrame:
    """Keep one row per ``key``: the one with the greatest ``version``.

    Rows equal in key and version are exact copies, so any one of them is the
    answer. ``row_number`` filtered to 1 plans as a partial top-1 before the
    shuffle and a final one after it, so only one row per key per map task
    crosses the network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_v", F.row_number().over(w)).filter(F.col("_v") == 1).drop("_v")


def normalize_status(c: Column) -> Column:
    """Trimmed, lower-cased order status."""
    return F.lower(F.trim(c))


def normalize_country(c: Column) -> Column:
    """Trimmed, upper-cased country code."""
    return F.upper(F.trim(c))


def normalize_gender(c: Column) -> Column:
    """Map spelling variants to M, F, Non-binary or Prefer not to say; anything else is NULL."""
    g = F.lower(F.trim(c))
    return (
        F.when(g.isin("m", "male"), F.lit("M"))
        .when(g.isin("f", "female"), F.lit("F"))
        .when(g == "non-binary", F.lit("Non-binary"))
        .when(g == "prefer not to say", F.lit("Prefer not to say"))
        .otherwise(F.lit(None).cast("string"))
    )


# ---------------------------------------------------------------- order lines

def latest_lines(order_lines: DataFrame) -> DataFrame:
    """Current version of every order line, all raw columns kept (ingested_at included)."""
    return latest_version(order_lines, LINE_KEY, "ingested_at")


def current_lines(order_lines: DataFrame) -> DataFrame:
    """Current order lines with normalized status, without calendar fields and ingested_at."""
    return latest_lines(order_lines).withColumn("status", normalize_status(F.col("status"))).drop("ingested_at")


def curate_lines(order_lines: DataFrame) -> DataFrame:
    """Current order lines with normalized status and calendar fields (no ingested_at)."""
    return add_order_calendar(current_lines(order_lines)).select(*CURATED_LINE_COLUMNS)


def replaced_lines(order_lines: DataFrame, delivery: Column) -> DataFrame:
    """Lines that a later ``delivery`` sends again: its name, the line's key and the ``year_month`` it had before."""
    sent = order_lines.select(*LINE_KEY, "ingested_at", delivery.alias("delivery"),
                              F.date_format("transaction_ts", "yyyy-MM").alias("year_month")).filter("delivery IS NOT NULL")
    before = F.lag(F.struct("delivery", "year_month")).over(Window.partitionBy(*LINE_KEY).orderBy("ingested_at"))
    return sent.withColumn("_before", before).filter("_before.delivery < delivery").select(
        "delivery", *LINE_KEY, "_before.year_month")


def done_lines(lines: DataFrame, require_ts: bool = True, require_customer: bool = False) -> DataFrame:
    """Completed lines of a curated lines table.

    ``require_ts`` drops lines without a transaction time (they belong to no
    month); ``require_customer`` drops lines without a customer.
    """
    out = lines.filter(F.col("status") == "completed")
    if require_ts:
        out = out.filter(F.col("transaction_ts").isNotNull())
    if require_customer:
        out = out.filter(F.col("customer_id").isNotNull())
    return out


def line_copy_report(order_lines: DataFrame) -> DataFrame:
    """One row: rows read, exact copies, superseded versions and current lines.

    The versions of a line are brought together once for both counts.
    """
    sent = order_lines.select(*LINE_KEY, "ingested_at").repartition(*LINE_KEY)
    versions = sent.groupBy(*LINE_KEY, "ingested_at").agg(F.count(F.lit(1)).alias("n"))
    per_line = versions.groupBy(*LINE_KEY).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_line.agg(
        F.sum("rows").cast("bigint").alias("rows_read"),
        (F.sum("rows") - F.sum("versions")).cast("bigint").alias("exact_copies"),
        (F.sum("versions") - F.count(F.lit(1))).cast("bigint").alias("superseded"),
        F.count(F.lit(1)).cast("bigint").alias("current_lines"),
    )


# ---------------------------------------------------------------- shoppers

def normalize_shoppers(shoppers: DataFrame) -> DataFrame:
    """Shopper rows with normalized gender and country."""
    return shoppers.withColumns(
        {"gender": normalize_gender(F.col("gender")), "country": normalize_country(F.col("country"))}
    )


def current_shoppers(shoppers: DataFrame) -> DataFrame:
    """Latest version per customer_id, gender and country normalized."""
    return normalize_shoppers(latest_version(shoppers, "customer_id", "updated_at")).select(*SHOPPER_COLUMNS)


# ---------------------------------------------------------------- products

def category_spelling(products: DataFrame) -> DataFrame:
    """Map of lower-cased trimmed category to its preferred spelling.

    The preferred spelling of categories equal ignoring case is the trimmed
    spelling most products use; ties go to the smallest string. One row per
    category, so the map is as small as the category list.
    """
    trimmed = products.select(F.trim("category").alias("spelling")).filter(F.col("spelling").isNotNull())
    counts = trimmed.groupBy("spelling").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(F.lower("spelling").alias("category_key")).agg(
        F.min_by("spelling", F.struct(-F.col("n"), F.col("spelling"))).alias("category_clean")
    )


def clean_products(products: DataFrame) -> DataFrame:
    """One row per product with the consistent category spelling."""
    spelling = category_spelling(products)
    cols = products.columns
    return (
        products.withColumn("category_key", F.lower(F.trim("category")))
        .join(spelling, "category_key", "left")
        .withColumn("category", F.col("category_clean"))
        .select(*cols)
    )


# ---------------------------------------------------------------- sessions

def dedup_sessions(web_sessions: DataFrame) -> DataFrame:
    """One row per session_id; rows with an equal session_id are exact copies."""
    return web_sessions.dropDuplicates(["session_id"])


def current_sessions(web_sessions: DataFrame) -> DataFrame:
    """Deduplicated sessions with normalized device, without calendar fields and ingested_at."""
    return dedup_sessions(web_sessions.drop("ingested_at")).withColumn("device", F.lower(F.trim("device")))


def curate_sessions(web_sessions: DataFrame) -> DataFrame:
    """Deduplicated sessions with normalized device and calendar fields (no ingested_at)."""
    return add_session_calendar(current_sessions(web_sessions)).select(*CURATED_SESSION_COLUMNS)


# ---------------------------------------------------------------- reviews

def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id; rows with an equal review_id are exact copies."""
    return reviews.dropDuplicates(["review_id"])

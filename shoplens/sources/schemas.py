"""Declared schemas of the five raw tables.

Jobs read with these schemas instead of inferring types, so a file with an
unexpected layout fails at read time rather than deep inside a job.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOPPERS = _schema(
    ("customer_id", T.LongType()),
    ("signup_date", T.DateType()),
    ("age", T.IntegerType()),
    ("gender", T.StringType()),
    ("country", T.StringType()),
    ("segment", T.StringType()),
    ("is_churned", T.IntegerType()),
    ("lifetime_value", MONEY),
    ("email_opt_in", T.IntegerType()),
    ("has_app", T.IntegerType()),
    ("updated_at", T.TimestampNTZType()),
)

PRODUCTS = _schema(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("brand", T.StringType()),
    ("price", MONEY),
    ("avg_rating", T.DoubleType()),
    ("num_ratings", T.IntegerType()),
    ("stock_quantity", T.IntegerType()),
    ("discount_pct", T.IntegerType()),
    ("is_featured", T.IntegerType()),
    ("weight_kg", T.DoubleType()),
)

ORDER_LINES = _schema(
    ("transaction_id", T.LongType()),
    ("line_no", T.IntegerType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("transaction_ts", T.TimestampNTZType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("total_amount", MONEY),
    ("discount_applied", T.IntegerType()),
    ("status", T.StringType()),
    ("payment_method", T.StringType()),
    ("shipping_cost", MONEY),
    ("ingested_at", T.TimestampNTZType()),
)

WEB_SESSIONS = _schema(
    ("session_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("session_start", T.TimestampNTZType()),
    ("device", T.StringType()),
    ("channel", T.StringType()),
    ("duration_seconds", T.IntegerType()),
    ("pages_viewed", T.IntegerType()),
    ("converted", T.IntegerType()),
    ("bounced", T.IntegerType()),
    ("cart_additions", T.IntegerType()),
    ("ingested_at", T.TimestampNTZType()),
)

REVIEWS = _schema(
    ("review_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("review_date", T.DateType()),
    ("rating", T.IntegerType()),
    ("review_text", T.StringType()),
    ("helpful_votes", T.IntegerType()),
    ("verified_purchase", T.IntegerType()),
)

SITE_EVENTS = _schema(
    ("event_id", T.LongType()),
    ("visitor_id", T.LongType()),
    ("event_ts", T.TimestampNTZType()),
    ("event_type", T.StringType()),
    ("product_id", T.LongType()),
    ("channel", T.StringType()),
    ("transaction_id", T.LongType()),
)

RAW_TABLES = {
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "order_lines": ORDER_LINES,
    "web_sessions": WEB_SESSIONS,
    "reviews": REVIEWS,
}

# Tables that only some jobs read.
EVENT_TABLES = {"site_events": SITE_EVENTS}

# Key of each raw table: the columns that should identify one row.
TABLE_KEYS = {
    "shoppers": ("customer_id",),
    "products": ("product_id",),
    "order_lines": ("transaction_id", "line_no"),
    "web_sessions": ("session_id",),
    "reviews": ("review_id",),
}

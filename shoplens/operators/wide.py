"""Wide tables: facts with their current dimension attributes attached.

Joins are left joins from the fact, so no line, session or review is lost or
repeated: the dimensions are reduced to one row per key first. Pass dimensions
that are stored tables: Spark then knows their size and broadcasts a small one,
and it can split the rows of a customer who holds a large share of a fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


SHOPPER_ATTRIBUTES = [
    "signup_date", "age", "gender", "country", "segment", "is_churned", "lifetime_value",
    "email_opt_in", "has_app",
]

PRODUCT_ATTRIBUTES = [
    "product_name", "category", "brand", "price", "avg_rating", "num_ratings", "stock_quantity",
    "discount_pct", "is_featured", "weight_kg",
]


def attach_shoppers(facts: DataFrame, shoppers_current: DataFrame, columns=SHOPPER_ATTRIBUTES) -> DataFrame:
    """Left-join current shopper ``columns`` by customer_id."""
    dim = shoppers_current.select("customer_id", *columns)
    return facts.join(dim, "customer_id", "left")


def attach_products(facts: DataFrame, products_clean: DataFrame, columns=PRODUCT_ATTRIBUTES) -> DataFrame:
    """Left-join product ``columns`` by product_id."""
    dim = products_clean.select("product_id", *columns)
    return facts.join(dim, "product_id", "left")


def transactions_wide(lines: DataFrame, shoppers_current: DataFrame, products_clean: DataFrame) -> DataFrame:
    """Curated lines with every shopper and product attribute."""
    cols = lines.columns
    out = attach_products(attach_shoppers(lines, shoppers_current), products_clean)
    return out.select(*cols, *SHOPPER_ATTRIBUTES, *PRODUCT_ATTRIBUTES)


def sessions_wide(sessions: DataFrame, shoppers_current: DataFrame) -> DataFrame:
    """Curated sessions with every shopper attribute."""
    cols = sessions.columns
    return attach_shoppers(sessions, shoppers_current).select(*cols, *SHOPPER_ATTRIBUTES)


def reviews_wide(reviews: DataFrame, shoppers_current: DataFrame, products_clean: DataFrame) -> DataFrame:
    """Deduplicated reviews with shopper segment and country, product category, brand and price."""
    cols = reviews.columns
    out = attach_products(
        attach_shoppers(reviews, shoppers_current, ["segment", "country"]),
        products_clean,
        ["category", "brand", "price"],
    )
    return out.select(*cols, "segment", "country", "category", "brand", "price")

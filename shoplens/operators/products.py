"""Product and category analyses over completed lines and the clean catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.joins import one_row
from shoplens.functions.numeric import money, pct, ratio, round_half_even
from shoplens.functions.stats import band_labels, quantile_agg, right_closed_band
from shoplens.operators.sales import pareto


def with_product(done: DataFrame, products_clean: DataFrame, columns=("category",)) -> DataFrame:
    """Attach product columns (default: category) by product_id, keeping every line."""
    dim = products_clean.select("product_id", *columns)
    return done.join(dim, "product_id", "left")


def catalog_summary(products_clean: DataFrame, lines: DataFrame) -> DataFrame:
    """One row: catalog products and categories, sold products and orphan product ids."""
    catalog = products_clean.select("product_id", "category")
    counts = catalog.agg(
        F.countDistinct("product_id").alias("products"), F.countDistinct("category").alias("categories")
    )
    sold_ids = lines.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    ids = catalog.select("product_id").distinct().withColumn("in_catalog", F.lit(True))
    flags = sold_ids.join(ids, "product_id", "left")
    sold = flags.agg(
        F.count_if(F.col("in_catalog").isNotNull()).cast("bigint").alias("sold_products"),
        F.count_if(F.col("in_catalog").isNull()).cast("bigint").alias("orphan_products"),
    )
    return counts.crossJoin(sold)


def category_sales(done: DataFrame, products_clean: DataFrame) -> DataFrame:
    """Per category (null for lines without one): gmv, orders, units, products, buyers, prices."""
    lines = with_product(done, products_clean)
    agg = lines.groupBy("category").agg(
        F.sum("total_amount").alias("gmv_dec"),
        F.countDistinct("transaction_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.countDistinct("product_id").alias("products"),
        F.countDistinct("customer_id").alias("buyers"),
        F.avg(money("unit_price")).alias("mean_unit_price"),
    )
    return agg.select(
        "category",
        money("gmv_dec").alias("gmv"),
        "orders",
        "units",
        "products",
        "buyers",
        "mean_unit_price",
        ratio("gmv_dec", "orders").alias("aov"),
    )


def category_pareto(done: DataFrame, products_clean: DataFrame) -> DataFrame:
    """Category sales with gmv share, running share and rank by gmv."""
    return pareto(category_sales(done, products_clean), "category")


def abc_class(cum_share, cuts=(80, 95)) -> F.Column:
    """A up to the first cut of running share, B up to the second, else C."""
    a, b = cuts
    return F.when(cum_share <= a, F.lit("A")).when(cum_share <= b, F.lit("B")).otherwise(F.lit("C"))


def category_quadrants(categories: DataFrame) -> DataFrame:
    """Quadrant of each category by orders and aov against their medians ('high' is >= median)."""
    med = categories.agg(
        quantile_agg("orders", 0.5).alias("med_orders"), quantile_agg("aov", 0.5).alias("med_aov")
    )
    hi_o = F.col("orders") >= F.col("med_orders")
    hi_a = F.col("aov") >= F.col("med_aov")
    quadrant = (
        F.when(hi_o & hi_a, F.lit("star"))
        .when(hi_o, F.lit("volume"))
        .when(hi_a, F.lit("premium"))
        .otherwise(F.lit("long_tail"))
    )
    return categories.crossJoin(one_row(med)).select(
        "category", "orders", "aov", "med_orders", "med_aov", quadrant.alias("quadrant")
    )


def category_ranking(done: DataFrame, products_clean: DataFrame, cuts=(80, 95)) -> DataFrame:
    """Category Pareto with ABC class and quadrant."""
    par = category_pareto(done, products_clean)
    quad = category_quadrants(par.select("category", "orders", "aov")).select("category", "quadrant")
    return _rank_with_quadrant(par, quad, cuts)


def _rank_with_quadrant(par: DataFrame, quad: DataFrame, cuts) -> DataFrame:
    joined = par.alias("p").join(
        quad.alias("q"), F.col("p.category").eqNullSafe(F.col("q.category")), "left"
    )
    return joined.select(
        F.col("p.category").alias("category"),
        "gmv",
        "orders",
        F.col("share_pct").alias("gmv_share_pct"),
        "cum_share_pct",
        abc_class(F.col("cum_share_pct"), cuts).alias("abc_class"),
        F.col("q.quadrant").alias("quadrant"),
    )


def brand_category_mix(done: DataFrame, products_clean: DataFrame, n: int = 10) -> DataFrame:
    """Each category's percent of gmv for the top ``n`` brands, zero-filled."""
    lines = with_product(done, products_clean, ("brand", "category")).filter(
        F.col("brand").isNotNull() & F.col("category").isNotNull()
    )
    cell = lines.groupBy("brand", "category").agg(F.sum("total_amount").alias("gmv_dec"))
    brands = cell.groupBy("brand").agg(F.sum("gmv_dec").alias("brand_dec"))
    top = brands.withColumn(
        "r", F.row_number().over(Window.orderBy(F.col("brand_dec").desc(), "brand"))
    ).filter(F.col("r") <= n)
    categories = cell.select("category").distinct()
    grid = F.broadcast(top.select("brand", "brand_dec")).crossJoin(F.broadcast(categories))
    return grid.join(cell, ["brand", "category"], "left").select(
        "brand",
        "category",
        money(F.coalesce("gmv_dec", F.lit(0))).alias("gmv"),
        pct(F.coalesce("gmv_dec", F.lit(0)), "brand_dec").alias("pct"),
    )


DISCOUNT_EDGES = [-1, 0, 10, 25, 51]


def discount_bands(done: DataFrame) -> DataFrame:
    """Four right-closed discount bands: orders, mean quantity and amount, gmv."""
    spark = done.sparkSession
    labels = band_labels(DISCOUNT_EDGES)
    spine = spark.createDataFrame(list(enumerate(labels, start=1)), "band_no int, band string")
    banded = done.withColumn("band_no", right_closed_band("discount_applied", DISCOUNT_EDGES)).filter(
        F.col("band_no").isNotNull()
    )
    agg = banded.groupBy("band_no").agg(
        F.countDistinct("transaction_id").alias("orders"),
        F.avg("quantity").alias("mean_quantity"),
        F.avg(money("total_amount")).alias("mean_amount"),
        F.sum("total_amount").alias("gmv_dec"),
    )
    return spine.join(agg, "band_no", "left").select(
        "band_no",
        "band",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "mean_quantity",
        "mean_amount",
        money(F.coalesce("gmv_dec", F.lit(0))).alias("gmv"),
    )


def product_performance(done: DataFrame, products_clean: DataFrame) -> DataFrame:
    """Per sold product: gmv, orders, mean unit price, rating, rating count, category."""
    agg = done.groupBy("product_id").agg(
        F.sum("total_amount").alias("gmv_dec"),
        F.countDistinct("transaction_id").alias("orders"),
        F.avg(money("unit_price")).alias("mean_unit_price"),
    )
    dim = products_clean.select("product_id", "avg_rating", "num_ratings", "category")
    return agg.join(dim, "product_id", "left").select(
        "product_id",
        money("gmv_dec").alias("gmv"),
        "orders",
        "mean_unit_price",
        "avg_rating",
        "num_ratings",
        "category",
    )


RATING_EDGES = [0, 2, 3, 3.5, 4, 4.5, 5.1]


def rating_band_sales(performance: DataFrame) -> DataFrame:
    """Six right-closed rating bands: products and mean orders per product."""
    spark = performance.sparkSession
    labels = band_labels(RATING_EDGES, fmt=lambda v: f"{v:g}")
    spine = spark.createDataFrame(list(enumerate(labels, start=1)), "band_no int, band string")
    banded = performance.withColumn("band_no", right_closed_band("avg_rating", RATING_EDGES)).filter(
        F.col("band_no").isNotNull()
    )
    agg = banded.groupBy("band_no").agg(
        F.count(F.lit(1)).alias("products"), F.avg("orders").alias("mean_orders")
    )
    return spine.join(agg, "band_no", "left").select(
        "band_no",
        "band",
        F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
        "mean_orders",
    )


def rating_reconciliation(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every product's stored rating and number of ratings beside those of its reviews.

    Stored ratings have one decimal, so a mean within ``0.05`` agrees. The test
    compares exact decimals: the sum of the ratings with the stored mean times their
    number.
    """
    rated = reviews.groupBy("product_id").agg(F.count("rating").alias("_rated"), F.sum("rating").alias("_sum"))
    stored = products.select("product_id", "avg_rating", "num_ratings", F.lit(True).alias("_known"))
    both = stored.join(rated, "product_id", "full").withColumn("rated", F.coalesce("_rated", F.lit(0)))
    gap = F.abs(F.col("avg_rating").cast("decimal(12,6)") * F.col("rated").cast("decimal(15,0)") - F.col("_sum"))
    return both.select(
        "product_id", F.col("_known").isNotNull().alias("in_catalog"), "avg_rating", "num_ratings", "rated",
        ratio("_sum", "rated").alias("mean_rating"),
        F.when(F.col("rated") > 0, gap * 20 <= F.col("rated")).alias("rating_agrees"),
        (F.col("num_ratings") == F.col("rated")).alias("count_agrees"))


def review_rating_summary(reviews_with_category: DataFrame) -> DataFrame:
    """Per category of deduplicated reviews: counts, mean rating, verified share, votes, blanks."""
    text = F.col("review_text")
    return reviews_with_category.groupBy("category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("mean_rating"),
        (F.avg("verified_purchase") * F.lit(100.0)).alias("verified_pct"),
        F.sum("helpful_votes").cast("bigint").alias("helpful_votes"),
        F.count_if(text.isNull() | text.rlike(r"^[\s\p{Z}]*$")).cast("bigint").alias("blank_text"),
    )


def rounded(df: DataFrame, cols, digits: int) -> DataFrame:
    """Round ``cols`` halves-to-even to ``digits`` decimals."""
    return df.withColumns({c: round_half_even(c, digits) for c in cols})


def stock_review(products_clean: DataFrame, done: DataFrame, days: int = 90) -> DataFrame:
    """Stock of every catalog product against its sales in the last ``days`` days of ``done``.

    ``done`` are completed lines with a time. A product is a slow mover when its
    stock outlasts the window at the present rate.
    """
    since = done.agg((F.max("transaction_ts") - F.make_dt_interval(F.lit(days))).alias("since"))
    recent = F.when(F.col("transaction_ts") > F.col("since"), F.col("quantity"))
    sold = done.crossJoin(one_row(since)).groupBy("product_id").agg(
        F.sum(recent).alias("sold"), F.max("transaction_ts").alias("last_sold"))
    units = F.coalesce("sold", F.lit(0)).cast("bigint")
    return products_clean.join(sold, "product_id", "left").select(
        "product_id", "category", "stock_quantity", units.alias("units"), "last_sold",
        F.when(units > 0, ratio(F.col("stock_quantity") * F.lit(days).cast("bigint"), units)).alias("days_of_cover"),
        (F.col("stock_quantity") > units).alias("slow_mover"),
        (F.col("stock_quantity") * F.col("price")).cast("decimal(38,2)").alias("stock_value"))

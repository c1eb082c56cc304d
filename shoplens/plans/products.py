"""Product, category, basket and review jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import affinity, approx, baskets, products, quality
from shoplens.plans.common import TABLES_SQL, Inputs, correlation_sql, pct_sql
from shoplens.sources.sinks import output_path, write_and_read, write_parquet

PERFORMANCE_VARIABLES = ["avg_rating", "orders", "gmv", "mean_unit_price"]


def _done(spark, data_dir):
    inp = Inputs(spark, data_dir)
    return inp, inp.done(require_ts=False)


def rating_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ratings checked against the reviews they should come from."""
    inp = Inputs(spark, data_dir)
    return products.rating_reconciliation(inp.raw.products, inp.reviews)


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and categories in the catalog, products ever sold and orphan product ids."""
    inp = Inputs(spark, data_dir)
    return products.catalog_summary(inp.stored("products"), inp.lines)


def category_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed sales per category with gmv share, running share and rank."""
    inp, done = _done(spark, data_dir)
    return products.category_pareto(done, inp.stored("products"))


def category_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's quadrant by orders and average order value against their medians."""
    inp, done = _done(spark, data_dir)
    return products.category_quadrants(products.category_sales(done, inp.stored("products")))


def brand_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's percent of gmv for the ten brands with most completed gmv."""
    inp, done = _done(spark, data_dir)
    return products.brand_category_mix(done, inp.stored("products"))


def discount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders, mean quantity and amount and gmv in four discount bands."""
    _, done = _done(spark, data_dir)
    return products.discount_bands(done)


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each completed order's set of products among the fifty found in most orders."""
    _, done = _done(spark, data_dir)
    return baskets.order_baskets(done)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sets in at least one percent of the order baskets."""
    return baskets.frequent_itemsets(order_baskets(spark, data_dir)).select("items", "size", "baskets", "support")


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every antecedent/consequent split of the frequent product sets with lift at least one."""
    itemsets = baskets.frequent_itemsets(order_baskets(spark, data_dir))
    return baskets.association_rules(write_and_read(itemsets, output_path(spark, "staged", "itemsets")))


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten rules with the highest lift, sides as short text."""
    return baskets.top_rules(association_rules(spark, data_dir))


def category_basket_rules(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """Association rules between the product categories bought together in completed orders.

    The same item-set mining as for products, with each order's categories as
    its items: categories are few and often combined, so sets of several
    categories reach the support threshold where single products rarely do.
    """
    inp, done = _done(spark, data_dir)
    lines = products.with_product(done, inp.stored("products")).filter("category IS NOT NULL")
    category_baskets = baskets.order_baskets(lines, item="category", top_n=None)
    return baskets.association_rules(baskets.frequent_itemsets(category_baskets, min_support))


def also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, the ten others that its buyers also buy most unusually often."""
    done = Inputs(spark, data_dir).done(require_ts=False, require_customer=True)
    return affinity.also_bought(done, output_path(spark, "also_bought"))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed gmv, orders and mean price per sold product with its rating and category."""
    inp, done = _done(spark, data_dir)
    return products.product_performance(done, inp.stored("products"))


def stock_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock of every product against its sales of the last 90 days: cover, slow movers and value."""
    inp = Inputs(spark, data_dir)
    return products.stock_review(inp.products, inp.done())


def rating_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean completed orders per product in six rating bands."""
    return products.rating_band_sales(product_performance(spark, data_dir))


def product_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r between rating, orders, gmv and mean price across sold products."""
    m = quality.correlation_matrix(product_performance(spark, data_dir), PERFORMANCE_VARIABLES)
    return products.rounded(m.select("col_a", "col_b", "r"), ["r"], 3)


def product_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category ranking with ABC class and quadrant; the other product results are written beside it."""
    inp = Inputs(spark, data_dir).materialize("product_analysis_report", "lines", "products")
    done = inp.done(require_ts=False)
    perf = products.product_performance(done, inp.stored("products"))
    itemsets = write_and_read(baskets.frequent_itemsets(baskets.order_baskets(done)), inp.out("staged", "itemsets"))
    outputs = {
        "brand_category_mix": products.brand_category_mix(done, inp.stored("products")),
        "discount_bands": products.discount_bands(done),
        "product_performance": perf,
        "rating_band_sales": products.rating_band_sales(perf),
        "frequent_itemsets": itemsets.select("items", "size", "baskets", "support"),
        "association_rules": baskets.association_rules(itemsets),
    }
    for name, df in outputs.items():
        write_parquet(df, inp.out("reports", "products", name))
    return products.category_ranking(done, inp.stored("products"))


def review_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, ratings, verified share, helpful votes and blank texts per product category."""
    inp = Inputs(spark, data_dir)
    with_cat = products.with_product(inp.reviews, inp.stored("products"))
    return products.review_rating_summary(with_cat)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of completed line amounts per category."""
    inp, done = _done(spark, data_dir)
    return approx.approx_amount_quantiles(products.with_product(done, inp.stored("products")))


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers and visitors per month."""
    inp = Inputs(spark, data_dir)
    return approx.approx_monthly_buyers(inp.done(), inp.sessions)



# ---------------------------------------------------------------- expected results as SQL (DuckDB)

_CATEGORY_SALES = """
, dc AS (SELECT d.*, p.category FROM done_any d LEFT JOIN prod p USING (product_id)),
cs AS (
    SELECT category, sum(total_amount)::DOUBLE AS gmv, count(DISTINCT transaction_id) AS orders,
           CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT product_id) AS products,
           count(DISTINCT customer_id) AS buyers, avg(unit_price::DOUBLE) AS mean_unit_price,
           sum(total_amount)::DOUBLE / count(DISTINCT transaction_id) AS aov
    FROM dc GROUP BY category)
"""

_PARETO = _CATEGORY_SALES + f"""
, par AS (
    SELECT *, sum(share_pct) OVER (ORDER BY gmv DESC, category ASC NULLS LAST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_share_pct,
           CAST(row_number() OVER (ORDER BY gmv DESC, category ASC NULLS LAST) AS INTEGER) AS rank
    FROM (SELECT *, {pct_sql('gmv', 'sum(gmv) OVER ()')} AS share_pct FROM cs) t),
med AS (SELECT quantile_cont(orders::DOUBLE, 0.5) AS med_orders, quantile_cont(aov, 0.5) AS med_aov FROM cs),
quad AS (
    SELECT category, orders, aov, med_orders, med_aov,
           CASE WHEN orders >= med_orders AND aov >= med_aov THEN 'star'
                WHEN orders >= med_orders THEN 'volume'
                WHEN aov >= med_aov THEN 'premium' ELSE 'long_tail' END AS quadrant
    FROM cs, med)
"""

CATALOG_SUMMARY_SQL = TABLES_SQL + """
, sold AS (SELECT DISTINCT product_id FROM cur WHERE product_id IS NOT NULL)
SELECT (SELECT count(DISTINCT product_id) FROM prod) AS products,
       (SELECT count(DISTINCT category) FROM prod) AS categories,
       (SELECT count(*) FROM sold WHERE product_id IN (SELECT product_id FROM prod)) AS sold_products,
       (SELECT count(*) FROM sold WHERE product_id NOT IN (SELECT product_id FROM prod)) AS orphan_products
"""

CATEGORY_PARETO_SQL = TABLES_SQL + _PARETO + """
SELECT category, gmv, orders, units, products, buyers, mean_unit_price, aov, share_pct, cum_share_pct, rank FROM par
"""

CATEGORY_QUADRANTS_SQL = TABLES_SQL + _PARETO + "SELECT * FROM quad"

PRODUCT_ANALYSIS_REPORT_SQL = TABLES_SQL + _PARETO + """
SELECT p.category, p.gmv, p.orders, p.share_pct AS gmv_share_pct, p.cum_share_pct,
       CASE WHEN p.cum_share_pct <= 80 THEN 'A' WHEN p.cum_share_pct <= 95 THEN 'B' ELSE 'C' END AS abc_class,
       q.quadrant
FROM par p LEFT JOIN quad q ON p.category IS NOT DISTINCT FROM q.category
"""

BRAND_CATEGORY_MIX_SQL = TABLES_SQL + f"""
, bl AS (
    SELECT d.total_amount, p.brand, p.category FROM done_any d JOIN prod p USING (product_id)
    WHERE p.brand IS NOT NULL AND p.category IS NOT NULL),
cell AS (SELECT brand, category, sum(total_amount) AS g FROM bl GROUP BY brand, category),
brands AS (SELECT brand, sum(g) AS bg FROM cell GROUP BY brand),
top AS (SELECT brand, bg FROM brands ORDER BY bg DESC, brand LIMIT 10),
cats AS (SELECT DISTINCT category FROM cell)
SELECT t.brand, c.category, coalesce(cell.g, 0)::DOUBLE AS gmv,
       {pct_sql('coalesce(cell.g, 0)::DOUBLE', 't.bg::DOUBLE')} AS pct
FROM top t CROSS JOIN cats c LEFT JOIN cell ON cell.brand = t.brand AND cell.category = c.category
"""

DISCOUNT_BANDS_SQL = TABLES_SQL + """
, b AS (
    SELECT *, CASE WHEN discount_applied > -1 AND discount_applied <= 0 THEN 1
                   WHEN discount_applied > 0 AND discount_applied <= 10 THEN 2
                   WHEN discount_applied > 10 AND discount_applied <= 25 THEN 3
                   WHEN discount_applied > 25 AND discount_applied <= 51 THEN 4 END AS band_no
    FROM done_any),
bands AS (SELECT * FROM (VALUES (1, '(-1,0]'), (2, '(0,10]'), (3, '(10,25]'), (4, '(25,51]')) t(band_no, band))
SELECT CAST(bands.band_no AS INTEGER) AS band_no, bands.band, count(DISTINCT b.transaction_id) AS orders,
       avg(b.quantity) AS mean_quantity, avg(b.total_amount::DOUBLE) AS mean_amount,
       coalesce(sum(b.total_amount), 0)::DOUBLE AS gmv
FROM bands LEFT JOIN b USING (band_no) GROUP BY bands.band_no, bands.band
"""

ORDER_BASKETS_SQL = TABLES_SQL + """
, q AS (
    SELECT transaction_id, product_id FROM done_any WHERE product_id IS NOT NULL
    GROUP BY transaction_id, product_id HAVING sum(quantity) > 0),
pop AS (SELECT product_id, count(*) AS n FROM q GROUP BY product_id),
top AS (SELECT product_id FROM pop ORDER BY n DESC, product_id LIMIT 50)
SELECT transaction_id, list_sort(list(DISTINCT product_id)) AS items
FROM q WHERE product_id IN (SELECT product_id FROM top) GROUP BY transaction_id
"""

_PERFORMANCE = """
, pp AS (
    SELECT product_id, sum(total_amount)::DOUBLE AS gmv, count(DISTINCT transaction_id) AS orders,
           avg(unit_price::DOUBLE) AS mean_unit_price
    FROM done_any GROUP BY product_id),
perf AS (
    SELECT pp.product_id, pp.gmv, pp.orders, pp.mean_unit_price, p.avg_rating, p.num_ratings, p.category
    FROM pp LEFT JOIN prod p USING (product_id))
"""

PRODUCT_PERFORMANCE_SQL = TABLES_SQL + _PERFORMANCE + "SELECT * FROM perf"

RATING_BAND_SALES_SQL = TABLES_SQL + _PERFORMANCE + """
, b AS (
    SELECT *, CASE WHEN avg_rating > 0 AND avg_rating <= 2 THEN 1 WHEN avg_rating > 2 AND avg_rating <= 3 THEN 2
                   WHEN avg_rating > 3 AND avg_rating <= 3.5 THEN 3 WHEN avg_rating > 3.5 AND avg_rating <= 4 THEN 4
                   WHEN avg_rating > 4 AND avg_rating <= 4.5 THEN 5 WHEN avg_rating > 4.5 AND avg_rating <= 5.1 THEN 6
              END AS band_no
    FROM perf),
bands AS (
    SELECT * FROM (VALUES (1, '(0,2]'), (2, '(2,3]'), (3, '(3,3.5]'), (4, '(3.5,4]'), (5, '(4,4.5]'),
                          (6, '(4.5,5.1]')) t(band_no, band))
SELECT CAST(bands.band_no AS INTEGER) AS band_no, bands.band, count(b.product_id) AS products,
       avg(b.orders) AS mean_orders
FROM bands LEFT JOIN b USING (band_no) GROUP BY bands.band_no, bands.band
"""

PRODUCT_CORRELATIONS_SQL = TABLES_SQL + _PERFORMANCE + correlation_sql("perf", PERFORMANCE_VARIABLES, 3, False)

REVIEW_RATING_SUMMARY_SQL = TABLES_SQL + """
SELECT p.category, count(*) AS reviews, count(r.rating) AS rated, avg(r.rating) AS mean_rating,
       avg(r.verified_purchase) * 100.0::DOUBLE AS verified_pct, CAST(sum(r.helpful_votes) AS BIGINT) AS helpful_votes,
       count(*) FILTER (WHERE r.review_text IS NULL OR regexp_full_match(r.review_text, '[\\s\\p{Z}]*')) AS blank_text
FROM rev r LEFT JOIN prod p USING (product_id) GROUP BY p.category
"""

RATING_RECONCILIATION_SQL = TABLES_SQL + """
, r AS (SELECT product_id, count(rating) AS rated, sum(rating) AS total FROM rev GROUP BY 1),
joined AS (
    SELECT product_id, p.product_id IS NOT NULL AS in_catalog, avg_rating, num_ratings, coalesce(rated, 0) AS rated, total
    FROM products p FULL JOIN r USING (product_id))
SELECT product_id, in_catalog, avg_rating, num_ratings, rated, CASE WHEN rated > 0 THEN total::DOUBLE / rated END AS mean_rating,
       CASE WHEN rated > 0 THEN abs(avg_rating::DECIMAL(12,6) * rated - total) <= 0.05 * rated END AS rating_agrees,
       num_ratings = rated AS count_agrees
FROM joined
"""

STOCK_REVIEW_SQL = TABLES_SQL + """
, sold AS (
    SELECT product_id, max(transaction_ts) AS last_sold,
           sum(quantity) FILTER (transaction_ts > (SELECT max(transaction_ts) - INTERVAL 90 DAY FROM done)) AS sold
    FROM done GROUP BY 1),
joined AS (SELECT p.*, CAST(coalesce(sold, 0) AS BIGINT) AS units, last_sold FROM prod p LEFT JOIN sold USING (product_id))
SELECT product_id, category, stock_quantity, units, last_sold,
       CASE WHEN units > 0 THEN (stock_quantity * 90)::DOUBLE / units END AS days_of_cover,
       stock_quantity > units AS slow_mover, CAST(stock_quantity * price AS DECIMAL(38,2)) AS stock_value
FROM joined
"""

ALSO_BOUGHT_SQL = TABLES_SQL + """
, bought AS (SELECT DISTINCT customer_id, product_id FROM done_any WHERE customer_id IS NOT NULL),
total AS (SELECT count(DISTINCT customer_id) AS n FROM bought),
buyers AS (SELECT product_id, count(*) AS buyers FROM bought GROUP BY 1),
common AS (
    SELECT a.product_id, b.product_id AS also_product_id, count(*) AS common_buyers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    GROUP BY 1, 2 HAVING count(*) >= 5),
pairs AS (
    SELECT c.*, a.buyers, b.buyers AS also_buyers, n
    FROM common c JOIN buyers a USING (product_id) JOIN buyers b ON b.product_id = also_product_id CROSS JOIN total
    WHERE common_buyers * n >= a.buyers * b.buyers),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY common_buyers::DOUBLE / also_buyers DESC,
                                      common_buyers DESC, also_product_id) AS INTEGER) AS rank
    FROM pairs)
SELECT product_id, rank, also_product_id, common_buyers, common_buyers::DOUBLE / buyers AS confidence,
       (common_buyers * n)::DOUBLE / (buyers * also_buyers)::DOUBLE AS lift
FROM ranked WHERE rank <= 10
"""

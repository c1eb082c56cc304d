"""Campaign jobs: what moved sales, what a promotion brought, and whom to win back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import campaigns, customers, rfm
from shoplens.plans.common import TABLES_SQL, Inputs
from shoplens.plans.customers import REPURCHASE_SUMMARY_SQL
from shoplens.plans.rfm import RFM_SEGMENTATION_SQL
from shoplens.sources.sinks import write_and_read

PROMOTION = (dt.date(2024, 11, 1), dt.date(2024, 11, 30))


def _described(inp: Inputs) -> DataFrame:
    return campaigns.with_country_and_category(inp.done(), inp.stored("shoppers"), inp.stored("products"))


def sales_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly changes in sales by country, category and payment method, split into more and larger orders."""
    inp = Inputs(spark, data_dir).materialize("sales_change_drivers", "lines", "shoppers", "products")
    lines = _described(inp).select("year_month", "transaction_id", "total_amount", *campaigns.CHANGE_DIMENSIONS)
    return campaigns.sales_change_drivers(write_and_read(lines, inp.out("staged", "sales_change_drivers", "described")))


def promotion_impact(spark: SparkSession, data_dir: str, first_day: dt.date = PROMOTION[0],
                     last_day: dt.date = PROMOTION[1]) -> DataFrame:
    """Sales before, during and after a promotion, and whether the buyers it won came back."""
    inp = Inputs(spark, data_dir).materialize("promotion_impact", "lines", "shoppers", "products")
    won = write_and_read(campaigns.buyers_won(inp.done(), first_day, last_day), inp.out("staged", "promotion_impact", "won"))
    return campaigns.promotion_impact(_described(inp), won, first_day, last_day)


def win_back_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers silent for longer than buyers usually take to reorder, most valuable first."""
    inp = Inputs(spark, data_dir).materialize("win_back_list", "lines", "shoppers", "products")
    done = inp.done()
    values = write_and_read(rfm.rfm_values(done, inp.shoppers), inp.out("staged", "win_back_list", "rfm_values"))
    usual_gap = customers.repurchase_summary(customers.repurchase_intervals(done))
    return campaigns.win_back_list(rfm.rfm_segments(rfm.rfm_scores(values)), usual_gap,
                                   campaigns.favourite_category(done, inp.products), inp.shoppers)


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

_DESCRIBED = """
, described AS (
    SELECT d.*, s.country, p.category FROM done d LEFT JOIN shop s USING (customer_id) LEFT JOIN prod p USING (product_id)),
grouped AS (
    SELECT 'all' AS dimension, 'all' AS value, * FROM described
    UNION ALL SELECT 'country', country, * FROM described
    UNION ALL SELECT 'category', category, * FROM described
    UNION ALL SELECT 'payment_method', payment_method, * FROM described)
"""

SALES_CHANGE_DRIVERS_SQL = TABLES_SQL + _DESCRIBED + """
, cells AS (
    SELECT dimension, value, year_month, sum(total_amount) AS gmv, count(DISTINCT transaction_id) AS orders
    FROM grouped GROUP BY ALL),
months AS (
    SELECT year_month, lag(year_month) OVER (ORDER BY year_month) AS before FROM (SELECT DISTINCT year_month FROM done) m),
pairs AS (
    SELECT g.dimension, g.value, m.year_month, coalesce(a.gmv, 0)::DECIMAL(18,2) AS gmv,
           coalesce(b.gmv, 0)::DECIMAL(18,2) AS prev_gmv, coalesce(a.orders, 0) AS orders, coalesce(b.orders, 0) AS prev_orders
    FROM (SELECT DISTINCT dimension, value FROM cells) g CROSS JOIN months m
    LEFT JOIN cells a ON a.dimension = g.dimension AND a.value IS NOT DISTINCT FROM g.value AND a.year_month = m.year_month
    LEFT JOIN cells b ON b.dimension = g.dimension AND b.value IS NOT DISTINCT FROM g.value AND b.year_month = m.before
    WHERE m.before IS NOT NULL AND (a.orders > 0 OR b.orders > 0))
SELECT *, CASE WHEN orders = 0 OR prev_orders = 0 THEN (gmv - prev_gmv)::DOUBLE
               ELSE (orders - prev_orders) * (gmv::DOUBLE / orders + prev_gmv::DOUBLE / prev_orders) / 2 END AS orders_effect,
       CASE WHEN orders = 0 OR prev_orders = 0 THEN 0::DOUBLE
            ELSE (gmv::DOUBLE / orders - prev_gmv::DOUBLE / prev_orders) * (orders + prev_orders) / 2 END AS aov_effect
FROM pairs
"""

PROMOTION_IMPACT_SQL = TABLES_SQL + _DESCRIBED + """
, periods AS (
    SELECT *, CASE WHEN transaction_ts::DATE BETWEEN '2024-10-02' AND '2024-10-31' THEN 'before'
                   WHEN transaction_ts::DATE BETWEEN '2024-11-01' AND '2024-11-30' THEN 'during'
                   WHEN transaction_ts::DATE BETWEEN '2024-12-01' AND '2024-12-30' THEN 'after' END AS period
    FROM grouped WHERE dimension <> 'payment_method'),
earlier AS (SELECT DISTINCT customer_id FROM done WHERE transaction_ts < '2024-11-01' AND customer_id IS NOT NULL),
later AS (SELECT DISTINCT customer_id FROM done WHERE transaction_ts >= '2024-12-01' AND customer_id IS NOT NULL),
sums AS (
    SELECT dimension, value,
           coalesce(sum(total_amount) FILTER (period = 'before'), 0)::DECIMAL(18,2) AS gmv_before,
           coalesce(sum(total_amount) FILTER (period = 'during'), 0)::DECIMAL(18,2) AS gmv_during,
           coalesce(sum(total_amount) FILTER (period = 'after'), 0)::DECIMAL(18,2) AS gmv_after,
           count(DISTINCT transaction_id) FILTER (period = 'during') AS orders_during,
           count(DISTINCT customer_id) FILTER (period = 'during' AND customer_id NOT IN (FROM earlier)) AS new_buyers,
           count(DISTINCT customer_id) FILTER (period = 'during' AND customer_id NOT IN (FROM earlier)
                                               AND customer_id IN (FROM later)) AS returned_buyers
    FROM periods WHERE period IS NOT NULL GROUP BY ALL)
SELECT dimension, value, gmv_before, gmv_during, gmv_after, orders_during,
       CASE WHEN gmv_before <> 0 THEN 100 * (gmv_during - gmv_before)::DOUBLE / gmv_before::DOUBLE END AS lift_pct,
       CASE WHEN gmv_before <> 0 THEN 100 * (gmv_after - gmv_before)::DOUBLE / gmv_before::DOUBLE END AS lasting_pct,
       new_buyers, returned_buyers
FROM sums
"""

WIN_BACK_LIST_SQL = TABLES_SQL + f"""
, segments AS ({RFM_SEGMENTATION_SQL}),
gap AS ({REPURCHASE_SUMMARY_SQL}),
favourites AS (
    SELECT customer_id, category AS top_category
    FROM (SELECT customer_id, category, sum(total_amount) AS spent FROM done JOIN prod USING (product_id)
          WHERE category IS NOT NULL GROUP BY ALL) c
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY spent DESC, category) = 1)
SELECT customer_id, CAST(row_number() OVER (ORDER BY monetary DESC, customer_id) AS INTEGER) AS rank, recency, monetary,
       segment_name, top_category, email_opt_in, has_app
FROM segments LEFT JOIN favourites USING (customer_id) LEFT JOIN shop USING (customer_id)
WHERE recency > (SELECT median_interval_days FROM gap)
"""

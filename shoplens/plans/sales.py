"""Sales jobs over completed order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import sales
from shoplens.plans.common import TABLES_SQL, Inputs, pct_sql
from shoplens.sources.sinks import write_parquet


def status_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per status and month with completed and non-completed shares."""
    return sales.status_mix_monthly(Inputs(spark, data_dir).lines)


def status_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percents of orders completed, not completed, cancelled and refunded."""
    return sales.status_rates(Inputs(spark, data_dir).lines)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed gmv, orders, buyers and average order value per month."""
    return sales.monthly_sales(Inputs(spark, data_dir).done())


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed gmv per calendar year and month."""
    return sales.monthly_seasonality(Inputs(spark, data_dir).done())


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed gmv and orders per weekday with weekend share and busiest and quietest day."""
    return sales.weekday_sales(Inputs(spark, data_dir).done())


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of monthly gmv against the same month a year earlier."""
    return sales.yoy_growth(Inputs(spark, data_dir).done())


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of monthly gmv against the previous month with sales."""
    return sales.mom_growth(Inputs(spark, data_dir).done())


def growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean year-over-year growth per year with mean and deviation of month-over-month growth."""
    return sales.growth_summary(Inputs(spark, data_dir).done())


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders, order share, gmv and average order value per payment method."""
    return sales.payment_mix(Inputs(spark, data_dir).done(require_ts=False))


def country_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed sales per shopper country with shares, running share and the top-three share."""
    inp = Inputs(spark, data_dir)
    return sales.country_pareto(inp.done(require_ts=False), inp.stored("shoppers"))


def shipping_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders' shipping cost per shopper country and payment method, with the free-shipping share."""
    inp = Inputs(spark, data_dir)
    return sales.shipping_cost_summary(inp.done(require_ts=False), inp.stored("shoppers"))


def discount_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, gmv and average order value of discounted against undiscounted lines."""
    return sales.discount_comparison(Inputs(spark, data_dir).done(require_ts=False))


def discount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of completed lines discounted, orders and average order value per month."""
    return sales.discount_trend(Inputs(spark, data_dir).done())


def sales_overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of completed sales; every sales breakdown is written beside it."""
    inp = Inputs(spark, data_dir).materialize("sales_overview_report", "lines", "shoppers")
    done, all_done = inp.done(), inp.done(require_ts=False)
    outputs = {
        "monthly_sales": sales.monthly_sales(done),
        "status_mix_monthly": sales.status_mix_monthly(inp.lines),
        "weekday_sales": sales.weekday_sales(done),
        "yoy_growth": sales.yoy_growth(done),
        "mom_growth": sales.mom_growth(done),
        "growth_summary": sales.growth_summary(done),
        "payment_mix": sales.payment_mix(all_done),
        "country_pareto": sales.country_pareto(all_done, inp.stored("shoppers")),
        "discount_comparison": sales.discount_comparison(all_done),
        "discount_trend": sales.discount_trend(done),
    }
    for name, df in outputs.items():
        write_parquet(df, inp.out("reports", "sales", name))
    return sales.sales_summary(inp.dated_lines)


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

STATUS_MIX_MONTHLY_SQL = TABLES_SQL + f"""
SELECT year_month, count(*) AS lines,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'refunded') AS refunded,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       (count(*) FILTER (WHERE status = 'completed'))::DOUBLE / count(*) AS completed_share,
       1 - (count(*) FILTER (WHERE status = 'completed'))::DOUBLE / count(*) AS non_completed_share
FROM cur WHERE transaction_ts IS NOT NULL GROUP BY year_month
"""

STATUS_RATES_SQL = TABLES_SQL + f"""
, o AS (
    SELECT count(DISTINCT transaction_id) AS orders,
           count(DISTINCT transaction_id) FILTER (WHERE status = 'completed') AS completed,
           count(DISTINCT transaction_id) FILTER (WHERE status = 'cancelled') AS cancelled,
           count(DISTINCT transaction_id) FILTER (WHERE status = 'refunded') AS refunded
    FROM cur)
SELECT orders, {pct_sql('completed', 'orders')} AS completed_pct,
       {pct_sql('orders - completed', 'orders')} AS non_completed_pct,
       {pct_sql('cancelled', 'orders')} AS cancelled_pct, {pct_sql('refunded', 'orders')} AS refunded_pct
FROM o
"""

MONTHLY_SALES_SQL = TABLES_SQL + """
SELECT year_month, sum(total_amount)::DOUBLE AS gmv, count(DISTINCT transaction_id) AS orders,
       count(DISTINCT customer_id) AS buyers,
       sum(total_amount)::DOUBLE / count(DISTINCT transaction_id) AS aov
FROM done GROUP BY year_month
"""

MONTHLY_SEASONALITY_SQL = TABLES_SQL + """
SELECT year, month, sum(total_amount)::DOUBLE AS gmv FROM done GROUP BY year, month
"""

WEEKDAY_SALES_SQL = TABLES_SQL + f"""
, names AS (
    SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'),
                          (5, 'Saturday'), (6, 'Sunday')) t(day_of_week, day_name)),
agg AS (
    SELECT day_of_week, sum(total_amount)::DOUBLE AS gmv, count(DISTINCT transaction_id) AS orders
    FROM done GROUP BY day_of_week),
days AS (SELECT n.day_of_week, n.day_name, a.gmv, a.orders FROM names n LEFT JOIN agg a USING (day_of_week))
SELECT CAST(day_of_week AS INTEGER) AS day_of_week, day_name, gmv, orders,
       {pct_sql('(SELECT coalesce(sum(orders), 0) FROM days WHERE day_of_week >= 5)', '(SELECT sum(orders) FROM days)')}
           AS weekend_order_pct,
       coalesce(day_of_week = (SELECT day_of_week FROM days WHERE gmv IS NOT NULL
                               ORDER BY gmv DESC, day_of_week LIMIT 1), false) AS is_busiest,
       coalesce(day_of_week = (SELECT day_of_week FROM days WHERE gmv IS NOT NULL
                               ORDER BY gmv ASC, day_of_week LIMIT 1), false) AS is_quietest
FROM days
"""

_SEASON = """
, season AS (SELECT year, month, sum(total_amount)::DOUBLE AS gmv FROM done GROUP BY year, month),
yoy AS (
    SELECT a.year, a.month, a.gmv, b.gmv AS prior_gmv,
           CASE WHEN b.gmv IS NULL OR b.gmv = 0 THEN NULL
                ELSE 100.0::DOUBLE * (a.gmv - b.gmv) / b.gmv END AS yoy_pct
    FROM season a LEFT JOIN season b ON b.year = a.year - 1 AND b.month = a.month),
months AS (SELECT year_month, sum(total_amount)::DOUBLE AS gmv FROM done GROUP BY year_month),
mom AS (
    SELECT year_month, gmv, prev_gmv,
           CASE WHEN prev_gmv = 0 THEN NULL ELSE 100.0::DOUBLE * (gmv - prev_gmv) / prev_gmv END AS mom_pct
    FROM (SELECT year_month, gmv, lag(gmv) OVER (ORDER BY year_month) AS prev_gmv FROM months) t)
"""

YOY_GROWTH_SQL = TABLES_SQL + _SEASON + "SELECT * FROM yoy"

MOM_GROWTH_SQL = TABLES_SQL + _SEASON + "SELECT * FROM mom"

GROWTH_SUMMARY_SQL = TABLES_SQL + _SEASON + """
, mm AS (SELECT avg(mom_pct) AS mean_mom_pct, stddev_samp(mom_pct) AS std_mom_pct FROM mom)
SELECT year, avg(yoy_pct) AS mean_yoy_pct, (SELECT mean_mom_pct FROM mm) AS mean_mom_pct,
       (SELECT std_mom_pct FROM mm) AS std_mom_pct
FROM yoy WHERE yoy_pct IS NOT NULL GROUP BY year
"""

PAYMENT_MIX_SQL = TABLES_SQL + f"""
, a AS (
    SELECT payment_method, count(DISTINCT transaction_id) AS orders, sum(total_amount)::DOUBLE AS gmv
    FROM done_any GROUP BY payment_method),
t AS (SELECT count(DISTINCT transaction_id) AS n FROM done_any)
SELECT payment_method, orders, {pct_sql('orders', '(SELECT n FROM t)')} AS order_share_pct, gmv,
       gmv / orders AS aov,
       CAST(row_number() OVER (ORDER BY gmv / orders DESC, payment_method ASC NULLS LAST) AS INTEGER) AS rank
FROM a
"""

COUNTRY_PARETO_SQL = TABLES_SQL + f"""
, a AS (
    SELECT s.country, sum(d.total_amount)::DOUBLE AS gmv, count(DISTINCT d.transaction_id) AS orders,
           count(DISTINCT d.customer_id) AS buyers
    FROM done_any d LEFT JOIN shop s USING (customer_id) GROUP BY s.country),
b AS (SELECT *, gmv / orders AS aov, {pct_sql('gmv', 'sum(gmv) OVER ()')} AS share_pct FROM a),
c AS (
    SELECT *, sum(share_pct) OVER (ORDER BY gmv DESC, country ASC NULLS LAST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_share_pct,
           CAST(row_number() OVER (ORDER BY gmv DESC, country ASC NULLS LAST) AS INTEGER) AS rank
    FROM b)
SELECT country, gmv, orders, buyers, aov, share_pct, cum_share_pct, rank,
       (SELECT cum_share_pct FROM c WHERE rank = (SELECT least(3, max(rank)) FROM c)) AS top_three_share_pct
FROM c
"""

DISCOUNT_COMPARISON_SQL = TABLES_SQL + f"""
, a AS (
    SELECT discount_applied > 0 AS discounted, count(DISTINCT transaction_id) AS orders,
           sum(total_amount)::DOUBLE AS gmv
    FROM done_any GROUP BY 1)
SELECT discounted, orders, gmv, gmv / orders AS aov, {pct_sql('orders', 'sum(orders) OVER ()')} AS order_share_pct,
       (SELECT gmv / orders FROM a WHERE discounted) - (SELECT gmv / orders FROM a WHERE NOT discounted) AS aov_gap
FROM a
"""

DISCOUNT_TREND_SQL = TABLES_SQL + f"""
SELECT year_month, {pct_sql("count(*) FILTER (WHERE discount_applied > 0)", "count(*)")} AS discounted_pct,
       count(DISTINCT transaction_id) AS orders,
       sum(total_amount)::DOUBLE / count(DISTINCT transaction_id) AS aov
FROM done GROUP BY year_month
"""

SALES_OVERVIEW_REPORT_SQL = TABLES_SQL + f"""
, m AS (SELECT year_month, sum(total_amount)::DOUBLE AS gmv FROM done GROUP BY year_month),
dated AS (SELECT * FROM cur WHERE transaction_ts IS NOT NULL),
st AS (
    SELECT count(DISTINCT transaction_id) AS n,
           count(DISTINCT transaction_id) FILTER (WHERE status = 'completed') AS c,
           count(DISTINCT transaction_id) FILTER (WHERE status = 'cancelled') AS x,
           count(DISTINCT transaction_id) FILTER (WHERE status = 'refunded') AS r
    FROM dated),
tot AS (SELECT sum(total_amount)::DOUBLE AS gmv, count(DISTINCT transaction_id) AS orders FROM done)
SELECT tot.gmv, tot.orders, tot.gmv / tot.orders AS aov, (SELECT count(*) FROM m) AS months,
       tot.gmv / (SELECT count(*) FROM m) AS mean_monthly_gmv,
       (SELECT year_month FROM m ORDER BY gmv DESC, year_month LIMIT 1) AS peak_month,
       (SELECT gmv FROM m ORDER BY gmv DESC, year_month LIMIT 1) AS peak_gmv,
       (SELECT year_month FROM m ORDER BY gmv, year_month LIMIT 1) AS trough_month,
       (SELECT gmv FROM m ORDER BY gmv, year_month LIMIT 1) AS trough_gmv,
       {pct_sql('st.c', 'st.n')} AS completed_pct, {pct_sql('st.x', 'st.n')} AS cancelled_pct,
       {pct_sql('st.r', 'st.n')} AS refunded_pct
FROM tot, st
"""

SHIPPING_COST_SUMMARY_SQL = TABLES_SQL + f"""
, o AS (
    SELECT transaction_id, customer_id, payment_method, sum(shipping_cost) AS ship, sum(total_amount) AS amount
    FROM done_any GROUP BY transaction_id, customer_id, payment_method),
a AS (
    SELECT s.country, o.payment_method, count(*) AS orders, sum(o.ship) AS ship, sum(o.amount) AS amount,
           count(*) FILTER (WHERE o.ship = 0) AS free_shipping_orders
    FROM o LEFT JOIN shop s USING (customer_id) GROUP BY s.country, o.payment_method)
SELECT country, payment_method, orders, ship::DOUBLE AS shipping, ship::DOUBLE / orders AS avg_shipping_per_order,
       free_shipping_orders, {pct_sql('free_shipping_orders', 'orders')} AS free_shipping_pct,
       {pct_sql('ship::DOUBLE', 'amount::DOUBLE')} AS shipping_pct_of_gmv
FROM a
"""

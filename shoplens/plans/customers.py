"""Customer jobs: cohorts, repurchase, lifetime value and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import customers
from shoplens.plans.common import TABLES_SQL, Inputs, pct_sql, round_sql
from shoplens.sources.sinks import write_parquet


def first_purchase_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each completed line tagged with its buyer's first completed month and whether it is in it."""
    return customers.first_purchase_cohort(Inputs(spark, data_dir).done()).drop("total_amount")


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly completed gmv, orders and buyers split into first-month and returning customers."""
    return customers.new_vs_returning(Inputs(spark, data_dir).done())


def new_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Averages over months of the new-gmv percent, new buyers and active buyers."""
    return customers.new_customer_summary(Inputs(spark, data_dir).done())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active share of each first-purchase cohort in each 30-day period up to twelve."""
    return customers.cohort_retention(Inputs(spark, data_dir).done())


def cohort_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend of each first-purchase cohort per 30-day period relative to its first period."""
    return customers.cohort_revenue_retention(Inputs(spark, data_dir).done())


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cohort retention after one, three and six periods."""
    return customers.retention_summary(customers.cohort_retention(Inputs(spark, data_dir).done()))


def retention_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many buyers return, and what they spend, by the channel that first brought them and by segment."""
    inp = Inputs(spark, data_dir)
    return customers.retention_by_group(inp.done(), inp.sessions, inp.shoppers)


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, first and last order, spend and mean whole-day gap per buyer."""
    return customers.repurchase_intervals(Inputs(spark, data_dir).done())


def repurchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many buyers order again, and the median and mean time between their orders."""
    return customers.repurchase_summary(customers.repurchase_intervals(Inputs(spark, data_dir).done()))


def order_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers at each completed-order count from 1 to 20."""
    return customers.order_count_distribution(Inputs(spark, data_dir).done())


def ltv_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of lifetime value capped at its 95th percentile, with uncapped mean and median."""
    return customers.ltv_distribution(Inputs(spark, data_dir).shoppers)


def ltv_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers, mean and median lifetime value per segment."""
    return customers.ltv_by_segment(Inputs(spark, data_dir).shoppers)


def ltv_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 90th percentile of lifetime value, shoppers at or above it and their value share."""
    return customers.ltv_concentration(Inputs(spark, data_dir).shoppers)


def churn_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and rounded mean age, value, opt-in and app use of churned against retained shoppers."""
    return customers.churn_profile(Inputs(spark, data_dir).shoppers)


def churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by country, by segment and overall, ranked within each dimension."""
    return customers.churn_rates(Inputs(spark, data_dir).shoppers)


def customer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered, buying and browsing customers and their overlaps."""
    inp = Inputs(spark, data_dir)
    return customers.customer_coverage(inp.raw.shoppers, inp.done(require_ts=False), inp.raw.web_sessions)


def customer_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage and repurchase headline; cohort, lifetime value and churn results are written beside it."""
    inp = Inputs(spark, data_dir).materialize("customer_analysis_report")
    done = inp.done()
    retention = customers.cohort_retention(done)
    outputs = {
        "new_vs_returning": customers.new_vs_returning(done),
        "cohort_retention": retention,
        "retention_summary": customers.retention_summary(retention),
        "repurchase_intervals": customers.repurchase_intervals(done),
        "ltv_by_segment": customers.ltv_by_segment(inp.shoppers),
        "ltv_concentration": customers.ltv_concentration(inp.shoppers),
        "churn_profile": customers.churn_profile(inp.shoppers),
        "churn_rates": customers.churn_rates(inp.shoppers),
    }
    for name, df in outputs.items():
        write_parquet(df, inp.out("reports", "customers", name))
    return customers.repurchase_headline(inp.raw.shoppers, done, inp.raw.web_sessions)


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

_COHORT = """
, buyer_lines AS (SELECT * FROM done WHERE customer_id IS NOT NULL),
cohorts AS (SELECT customer_id, min(year_month) AS cohort_month FROM buyer_lines GROUP BY customer_id),
tagged AS (
    SELECT l.*, c.cohort_month, l.year_month = c.cohort_month AS is_new
    FROM buyer_lines l JOIN cohorts c USING (customer_id))
"""

FIRST_PURCHASE_COHORT_SQL = TABLES_SQL + _COHORT + """
SELECT transaction_id, line_no, customer_id, year_month, cohort_month, is_new FROM tagged
"""

_NEW_VS_RETURNING = _COHORT + f"""
, nvr AS (
    SELECT year_month, sum(total_amount)::DOUBLE AS gmv,
           coalesce(sum(total_amount) FILTER (WHERE is_new), 0)::DOUBLE AS new_gmv,
           (sum(total_amount) - coalesce(sum(total_amount) FILTER (WHERE is_new), 0))::DOUBLE AS returning_gmv,
           {pct_sql("coalesce(sum(total_amount) FILTER (WHERE is_new), 0)::DOUBLE", "sum(total_amount)::DOUBLE")}
               AS new_gmv_pct,
           count(DISTINCT transaction_id) AS orders, count(DISTINCT customer_id) AS buyers,
           count(DISTINCT transaction_id) FILTER (WHERE is_new) AS new_orders,
           count(DISTINCT customer_id) FILTER (WHERE is_new) AS new_buyers
    FROM tagged GROUP BY year_month)
"""

NEW_VS_RETURNING_SQL = TABLES_SQL + _NEW_VS_RETURNING + "SELECT * FROM nvr"

NEW_CUSTOMER_SUMMARY_SQL = TABLES_SQL + _NEW_VS_RETURNING + """
SELECT count(*) AS months, avg(new_gmv_pct) AS mean_new_gmv_pct, avg(new_buyers) AS mean_new_buyers,
       avg(buyers) AS mean_buyers
FROM nvr
"""

_RETENTION = f"""
, active_months AS (SELECT DISTINCT customer_id, year_month FROM done WHERE customer_id IS NOT NULL),
first_months AS (SELECT customer_id, min(year_month) AS cohort_month FROM active_months GROUP BY customer_id),
periods AS (
    SELECT a.customer_id, f.cohort_month,
           CAST(floor(datediff('day', CAST(f.cohort_month || '-01' AS DATE), CAST(a.year_month || '-01' AS DATE))
                      / 30) AS INTEGER) AS period
    FROM active_months a JOIN first_months f USING (customer_id)),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first_months GROUP BY cohort_month),
retention AS (
    SELECT p.cohort_month, p.period, count(DISTINCT p.customer_id) AS active, s.cohort_size,
           {pct_sql('count(DISTINCT p.customer_id)', 's.cohort_size')} AS retention_pct
    FROM periods p JOIN sizes s USING (cohort_month)
    WHERE p.period <= 12
    GROUP BY p.cohort_month, p.period, s.cohort_size)
"""

COHORT_RETENTION_SQL = TABLES_SQL + _RETENTION + "SELECT * FROM retention"

RETENTION_SUMMARY_SQL = TABLES_SQL + _RETENTION + """
, wanted AS (SELECT * FROM (VALUES (1), (3), (6)) t(period))
SELECT CAST(w.period AS INTEGER) AS period, avg(r.retention_pct) AS mean_retention_pct,
       count(r.cohort_month) AS cohorts
FROM wanted w LEFT JOIN retention r USING (period) GROUP BY w.period
"""

REPURCHASE_INTERVALS_SQL = TABLES_SQL + """
SELECT customer_id, count(DISTINCT transaction_id) AS orders, min(transaction_ts) AS first_order,
       max(transaction_ts) AS last_order, sum(total_amount)::DOUBLE AS spend,
       CASE WHEN count(DISTINCT transaction_id) > 1
            THEN (datediff('second', min(transaction_ts), max(transaction_ts)) // 86400)::DOUBLE
                 / (count(DISTINCT transaction_id) - 1) END AS mean_interval_days
FROM done WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

REPURCHASE_SUMMARY_SQL = f"""
WITH buyers AS ({REPURCHASE_INTERVALS_SQL})
SELECT count(*) AS buyers, count(*) FILTER (WHERE orders = 1) AS one_time_buyers,
       count(*) FILTER (WHERE orders > 1) AS repeat_buyers,
       100.0::DOUBLE * count(*) FILTER (WHERE orders = 1) / count(*) AS one_time_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE orders > 1) / count(*) AS repeat_pct,
       avg(orders) AS mean_orders, median(mean_interval_days) AS median_interval_days,
       avg(mean_interval_days) AS mean_interval_days
FROM buyers
"""

ORDER_COUNT_DISTRIBUTION_SQL = TABLES_SQL + """
SELECT orders, count(*) AS customers FROM (
    SELECT customer_id, count(DISTINCT transaction_id) AS orders
    FROM done WHERE customer_id IS NOT NULL GROUP BY customer_id) t
WHERE orders BETWEEN 1 AND 20 GROUP BY orders
"""

LTV_DISTRIBUTION_SQL = TABLES_SQL + """
, v AS (SELECT lifetime_value::DOUBLE AS ltv FROM shop WHERE lifetime_value IS NOT NULL),
st AS (SELECT quantile_cont(ltv, 0.95) AS cap, avg(ltv) AS mean, quantile_cont(ltv, 0.5) AS median FROM v),
capped AS (SELECT least(ltv, (SELECT cap FROM st)) AS x FROM v),
rng AS (SELECT min(x) AS lo, max(x) AS hi FROM capped),
binned AS (
    SELECT CASE WHEN rng.hi = rng.lo THEN 1
                ELSE least(CAST(floor((x - rng.lo) / ((rng.hi - rng.lo) / 50.0::DOUBLE)) AS INTEGER) + 1, 50)
           END AS bin
    FROM capped, rng),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51))
SELECT bins.bin, rng.lo + (bins.bin - 1) * ((rng.hi - rng.lo) / 50.0::DOUBLE) AS lower,
       CASE WHEN bins.bin = 50 THEN rng.hi ELSE rng.lo + bins.bin * ((rng.hi - rng.lo) / 50.0::DOUBLE) END AS upper,
       (SELECT count(*) FROM binned b WHERE b.bin = bins.bin) AS n, st.cap, st.mean, st.median
FROM bins, rng, st
"""

LTV_BY_SEGMENT_SQL = TABLES_SQL + """
SELECT segment, count(*) AS shoppers, avg(lifetime_value::DOUBLE) AS mean_ltv,
       quantile_cont(lifetime_value::DOUBLE, 0.5) AS median_ltv
FROM shop GROUP BY segment
"""

LTV_CONCENTRATION_SQL = TABLES_SQL + f"""
, p AS (SELECT quantile_cont(lifetime_value::DOUBLE, 0.9) AS p90 FROM shop)
SELECT p90, count(*) FILTER (WHERE lifetime_value::DOUBLE >= p90) AS top_shoppers,
       {pct_sql("coalesce(sum(lifetime_value) FILTER (WHERE lifetime_value::DOUBLE >= p90), 0)::DOUBLE",
                "sum(lifetime_value)::DOUBLE")} AS top_share_pct
FROM shop, p GROUP BY p90
"""

CHURN_PROFILE_SQL = TABLES_SQL + f"""
SELECT is_churned, count(*) AS shoppers, {round_sql('avg(age)')} AS mean_age,
       {round_sql('avg(lifetime_value::DOUBLE)')} AS mean_ltv, {round_sql('avg(email_opt_in)')} AS email_opt_in_rate,
       {round_sql('avg(has_app)')} AS has_app_rate
FROM shop GROUP BY is_churned
"""

CHURN_RATES_SQL = TABLES_SQL + """
, g AS (
    SELECT 'country' AS dimension, country AS value, count(*) AS shoppers, avg(is_churned) AS churn_rate
    FROM shop GROUP BY country
    UNION ALL
    SELECT 'segment', segment, count(*), avg(is_churned) FROM shop GROUP BY segment
    UNION ALL
    SELECT 'overall', NULL, count(*), avg(is_churned) FROM shop)
SELECT dimension, value, shoppers, churn_rate,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY churn_rate DESC NULLS LAST, value ASC NULLS LAST)
            AS INTEGER) AS rank
FROM g
"""

CUSTOMER_COVERAGE_SQL = TABLES_SQL + """
, r AS (SELECT DISTINCT customer_id FROM shoppers WHERE customer_id IS NOT NULL),
b AS (SELECT DISTINCT customer_id FROM done_any WHERE customer_id IS NOT NULL),
w AS (SELECT DISTINCT customer_id FROM web_sessions WHERE customer_id IS NOT NULL)
SELECT (SELECT count(*) FROM r) AS registered, (SELECT count(*) FROM b) AS buyers,
       (SELECT count(*) FROM w) AS browsers,
       (SELECT count(*) FROM b JOIN r USING (customer_id)) AS buyers_registered,
       (SELECT count(*) FROM w JOIN r USING (customer_id)) AS browsers_registered,
       (SELECT count(*) FROM b JOIN w USING (customer_id)) AS buying_browsers
"""

CUSTOMER_ANALYSIS_REPORT_SQL = TABLES_SQL + f"""
, pb AS (
    SELECT customer_id, count(DISTINCT transaction_id) AS orders
    FROM done WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT (SELECT count(DISTINCT customer_id) FROM shoppers) AS registered, (SELECT count(*) FROM pb) AS buyers,
       (SELECT count(DISTINCT customer_id) FROM web_sessions) AS browsers,
       (SELECT count(*) FROM pb WHERE orders = 1) AS one_time_buyers,
       (SELECT count(*) FROM pb WHERE orders > 1) AS repeat_buyers,
       {pct_sql('(SELECT count(*) FROM pb WHERE orders > 1)', '(SELECT count(*) FROM pb)')} AS repeat_pct,
       (SELECT avg(orders) FROM pb) AS mean_orders
"""

COHORT_REVENUE_RETENTION_SQL = TABLES_SQL + f"""
, spend AS (
    SELECT customer_id, year_month, sum(total_amount) AS spend
    FROM done WHERE customer_id IS NOT NULL GROUP BY customer_id, year_month),
firsts AS (SELECT customer_id, min(year_month) AS cohort_month FROM spend GROUP BY customer_id),
per AS (
    SELECT f.cohort_month,
           CAST(floor(datediff('day', CAST(f.cohort_month || '-01' AS DATE), CAST(s.year_month || '-01' AS DATE))
                      / 30) AS INTEGER) AS period,
           s.spend
    FROM spend s JOIN firsts f USING (customer_id)),
agg AS (SELECT cohort_month, period, sum(spend) AS g FROM per WHERE period <= 12 GROUP BY cohort_month, period)
SELECT a.cohort_month, a.period, a.g::DOUBLE AS gmv, b.g::DOUBLE AS base_gmv,
       {pct_sql('a.g::DOUBLE', 'b.g::DOUBLE')} AS revenue_retention_pct
FROM agg a JOIN agg b ON a.cohort_month = b.cohort_month AND b.period = 0
"""

_ACTIVE = "floor(datediff('day', strptime(cohort || '-01', '%Y-%m-%d'), strptime(year_month || '-01', '%Y-%m-%d')) / 30)"

RETENTION_BY_GROUP_SQL = TABLES_SQL + f"""
, bl AS (SELECT *, min(year_month) OVER (PARTITION BY customer_id) AS cohort FROM done WHERE customer_id IS NOT NULL),
chan AS (
    SELECT customer_id, channel FROM sess WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY session_start, session_id) = 1),
per AS (
    SELECT customer_id, count(DISTINCT transaction_id) > 1 AS again, sum(total_amount) AS spend,
           bool_or({_ACTIVE} = 1) AS p1, bool_or({_ACTIVE} = 3) AS p3, bool_or({_ACTIVE} = 6) AS p6
    FROM bl GROUP BY 1),
both_ways AS (
    SELECT 'first_channel' AS dimension, channel AS value, per.* FROM per LEFT JOIN chan USING (customer_id)
    UNION ALL SELECT 'segment', segment, per.* FROM per LEFT JOIN shop USING (customer_id))
SELECT dimension, value, count(*) AS buyers, 100.0::DOUBLE * avg(again::INT) AS repeat_pct,
       100.0::DOUBLE * avg(p1::INT) AS retained_1, 100.0::DOUBLE * avg(p3::INT) AS retained_3,
       100.0::DOUBLE * avg(p6::INT) AS retained_6, sum(spend)::DOUBLE / count(*) AS gmv_per_buyer
FROM both_ways GROUP BY ALL
"""

"""Visit jobs: site events grouped into visits, and the funnel per traffic channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import visits
from shoplens.plans.common import TABLES_SQL, Inputs
from shoplens.sources.sinks import publish, write_and_read


def site_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits with their channel, event counts and the orders placed in them."""
    return visits.site_visits(Inputs(spark, data_dir).raw.site_events)


def visit_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel and revenue per channel; the visits and the visit of every order are written beside it."""
    inp = Inputs(spark, data_dir)
    stored = publish(visits.site_visits(inp.raw.site_events), inp.out("visits", "visits"))
    orders = publish(visits.visit_orders(stored), inp.out("visits", "orders"))
    return visits.visit_funnel(stored, orders, inp.done(require_ts=False))


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visits view every product, put it in the cart and buy it."""
    inp = Inputs(spark, data_dir)
    slices = write_and_read(visits.visit_slices(inp.raw.site_events), inp.out("staged", "product_conversion", "slices"))
    return visits.product_conversion(slices, inp.raw.site_events, inp.done(require_ts=False), inp.products)


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

_VISITS = """
gaps AS (
    SELECT *, CASE WHEN event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS fresh
    FROM (SELECT DISTINCT * FROM site_events) e WINDOW w AS (PARTITION BY visitor_id ORDER BY event_ts, event_id)),
numbered AS (
    SELECT *, sum(fresh) OVER (PARTITION BY visitor_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS visit
    FROM gaps),
placed AS (
    SELECT event_id FROM numbered WHERE event_type = 'purchase' AND transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY event_ts, event_id) = 1),
visits AS (
    SELECT visitor_id, min(event_ts) AS visit_start, max(event_ts) AS visit_end, count(*) AS events,
           count(*) FILTER (event_type = 'product_view') AS product_views,
           count(*) FILTER (event_type = 'add_to_cart') AS cart_additions,
           first(channel ORDER BY event_ts, event_id) FILTER (channel IS NOT NULL) AS channel,
           coalesce(list(transaction_id ORDER BY transaction_id) FILTER (p.event_id IS NOT NULL), []) AS transaction_ids
    FROM numbered n LEFT JOIN placed p USING (event_id) GROUP BY visitor_id, visit)
"""

SITE_VISITS_SQL = "WITH " + _VISITS + "SELECT * FROM visits"

PRODUCT_CONVERSION_SQL = TABLES_SQL + ", " + _VISITS + """
, steps AS (
    SELECT product_id, visitor_id, visit, event_type AS step FROM numbered
    WHERE event_type IN ('product_view', 'add_to_cart') AND product_id IS NOT NULL
    UNION
    SELECT d.product_id, visitor_id, visit, 'bought' FROM numbered n JOIN placed USING (event_id)
    JOIN done_any d USING (transaction_id) WHERE d.product_id IS NOT NULL),
per_visit AS (
    SELECT product_id, visitor_id, visit, bool_or(step = 'product_view') AS v, bool_or(step = 'add_to_cart') AS c,
           bool_or(step = 'bought') AS b
    FROM steps GROUP BY ALL),
counts AS (
    SELECT product_id, count(*) FILTER (v) AS viewed, count(*) FILTER (c) AS carted, count(*) FILTER (b) AS bought,
           count(*) FILTER (c AND NOT b) AS abandoned
    FROM per_visit GROUP BY 1)
SELECT product_id, category, discount_pct, viewed, carted, bought, abandoned,
       CASE WHEN viewed > 0 THEN 100.0::DOUBLE * carted / viewed END AS cart_pct,
       CASE WHEN viewed > 0 THEN 100.0::DOUBLE * bought / viewed END AS buy_pct
FROM counts LEFT JOIN prod USING (product_id)
"""

VISIT_FUNNEL_REPORT_SQL = TABLES_SQL + ", " + _VISITS + """
, amounts AS (SELECT transaction_id, sum(total_amount) AS amount FROM done_any GROUP BY 1),
per_visit AS (
    SELECT v.*, product_views > 0 AS b, product_views > 0 AND cart_additions > 0 AS c,
           (SELECT count(*) FROM amounts a WHERE list_contains(v.transaction_ids, a.transaction_id)) AS n_paid,
           (SELECT sum(amount) FROM amounts a WHERE list_contains(v.transaction_ids, a.transaction_id)) AS amount
    FROM visits v)
SELECT channel, count(*) AS visits, count(*) FILTER (b) AS browsed, count(*) FILTER (c) AS carted,
       count(*) FILTER (c AND len(transaction_ids) > 0) AS ordered, count(*) FILTER (c AND n_paid > 0) AS paid,
       CAST(sum(n_paid) AS BIGINT) AS paid_orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS gmv,
       coalesce(sum(amount), 0)::DOUBLE / count(*) AS gmv_per_visit
FROM per_visit GROUP BY channel
"""

"""Conversion funnel jobs over web sessions and paid orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import funnel
from shoplens.plans.common import TABLES_SQL, Inputs, pct_sql, round_sql
from shoplens.sources.sinks import write_parquet


def _overall(inp: Inputs) -> DataFrame:
    return funnel.funnel_overall(inp.sessions, inp.done(require_ts=False))


def funnel_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five independently counted stages from sessions to paid orders with their percents."""
    return _overall(Inputs(spark, data_dir))


def funnel_largest_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adjacent pair of funnel stages with the largest fall in count."""
    return funnel.funnel_largest_drop(_overall(Inputs(spark, data_dir)))


def funnel_loss_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per funnel step: the drop, its value at the overall order value and its share of the loss."""
    inp = Inputs(spark, data_dir)
    return funnel.funnel_loss_value(_overall(inp), inp.done(require_ts=False))


def funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage counts, step rates and conversion per normalized device."""
    return funnel.funnel_by_device(Inputs(spark, data_dir).sessions)


def funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, traffic share, conversion and cart rate per channel, with the mean conversion."""
    return funnel.funnel_by_channel(Inputs(spark, data_dir).sessions)


def funnel_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and conversion, cart and bounce rates per month."""
    return funnel.funnel_by_period(Inputs(spark, data_dir).sessions)


def conversion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly conversion of the first half of the months against the second."""
    return funnel.conversion_trend(funnel.funnel_by_period(Inputs(spark, data_dir).sessions))


def funnel_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall stages; device, channel and monthly breakdowns, drop, loss and trend written beside it."""
    inp = Inputs(spark, data_dir).materialize("funnel_analysis_report", "lines", "sessions")
    overall = _overall(inp)
    periods = funnel.funnel_by_period(inp.sessions)
    outputs = {
        "funnel_by_device": funnel.funnel_by_device(inp.sessions),
        "funnel_by_channel": funnel.funnel_by_channel(inp.sessions),
        "funnel_by_period": periods,
        "funnel_largest_drop": funnel.funnel_largest_drop(overall),
        "funnel_loss_value": funnel.funnel_loss_value(overall, inp.done(require_ts=False)),
        "conversion_trend": funnel.conversion_trend(periods),
    }
    for name, df in outputs.items():
        write_parquet(df, inp.out("reports", "funnel", name))
    return overall


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

_STAGES = f"""
, converters AS (SELECT DISTINCT customer_id FROM sess WHERE converted = 1 AND customer_id IS NOT NULL),
stages AS (
    SELECT 1 AS stage_no, 'sessions' AS stage, 'sessions' AS unit, (SELECT count(*) FROM sess) AS count
    UNION ALL SELECT 2, 'engaged', 'sessions', (SELECT count(*) FROM sess WHERE bounced = 0)
    UNION ALL SELECT 3, 'cart', 'sessions', (SELECT count(*) FROM sess WHERE cart_additions > 0)
    UNION ALL SELECT 4, 'converted', 'sessions', (SELECT count(*) FROM sess WHERE converted = 1)
    UNION ALL SELECT 5, 'paid', 'orders',
        (SELECT count(DISTINCT transaction_id) FROM done_any WHERE customer_id IN (SELECT customer_id FROM converters))),
overall AS (
    SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, unit, CAST(count AS BIGINT) AS count,
           {round_sql(pct_sql('count', 'first_value(count) OVER (ORDER BY stage_no)'))} AS pct_of_first,
           CASE WHEN stage_no = 1 THEN 100.0::DOUBLE
                ELSE {round_sql(pct_sql('count', 'lag(count) OVER (ORDER BY stage_no)'))} END AS pct_of_previous
    FROM stages),
steps AS (
    SELECT stage_no AS step, lag(stage) OVER (ORDER BY stage_no) AS from_stage, stage AS to_stage,
           lag(count) OVER (ORDER BY stage_no) - count AS drop
    FROM overall)
"""

FUNNEL_OVERALL_SQL = TABLES_SQL + _STAGES + "SELECT * FROM overall"

FUNNEL_ANALYSIS_REPORT_SQL = FUNNEL_OVERALL_SQL

FUNNEL_LARGEST_DROP_SQL = TABLES_SQL + _STAGES + """
SELECT from_stage, to_stage, drop FROM steps WHERE step >= 2 ORDER BY drop DESC, step LIMIT 1
"""

FUNNEL_LOSS_VALUE_SQL = TABLES_SQL + _STAGES + f"""
, aov AS (SELECT sum(total_amount)::DOUBLE / count(DISTINCT transaction_id) AS aov FROM done_any),
lost AS (SELECT step, from_stage, to_stage, drop, drop * (SELECT aov FROM aov) AS lost_value FROM steps WHERE step >= 2)
SELECT step, from_stage, to_stage, drop, lost_value,
       {round_sql(pct_sql('lost_value', 'sum(lost_value) OVER ()'), 1)} AS loss_share_pct
FROM lost
"""

FUNNEL_BY_DEVICE_SQL = TABLES_SQL + """
, d AS (
    SELECT device, count(*) AS sessions, count(*) FILTER (WHERE bounced = 0) AS engaged,
           count(*) FILTER (WHERE cart_additions > 0) AS cart, count(*) FILTER (WHERE converted = 1) AS converted
    FROM sess GROUP BY device)
SELECT device, sessions, engaged, cart, converted,
       CASE WHEN sessions = 0 THEN 0.0 ELSE engaged::DOUBLE / sessions END AS engage_rate,
       CASE WHEN engaged = 0 THEN 0.0 ELSE cart::DOUBLE / engaged END AS cart_rate,
       CASE WHEN cart = 0 THEN 0.0 ELSE converted::DOUBLE / cart END AS buy_rate,
       CASE WHEN sessions = 0 THEN 0.0 ELSE converted::DOUBLE / sessions END AS conversion
FROM d
"""

FUNNEL_BY_CHANNEL_SQL = TABLES_SQL + f"""
, c AS (
    SELECT channel, count(*) AS sessions,
           (count(*) FILTER (WHERE converted = 1))::DOUBLE / count(*) AS conversion,
           (count(*) FILTER (WHERE cart_additions > 0))::DOUBLE / count(*) AS cart_rate
    FROM sess GROUP BY channel)
SELECT channel, sessions, {pct_sql('sessions', 'sum(sessions) OVER ()')} AS traffic_share_pct, conversion, cart_rate,
       avg(conversion) OVER () AS mean_conversion
FROM c
"""

_PERIODS = """
, periods AS (
    SELECT year_month, count(*) AS sessions,
           (count(*) FILTER (WHERE converted = 1))::DOUBLE / count(*) AS conversion,
           (count(*) FILTER (WHERE cart_additions > 0))::DOUBLE / count(*) AS cart_rate,
           (count(*) FILTER (WHERE bounced = 1))::DOUBLE / count(*) AS bounce_rate
    FROM sess WHERE year_month IS NOT NULL GROUP BY year_month)
"""

FUNNEL_BY_PERIOD_SQL = TABLES_SQL + _PERIODS + "SELECT * FROM periods"

CONVERSION_TREND_SQL = TABLES_SQL + _PERIODS + """
, ranked AS (
    SELECT conversion, row_number() OVER (ORDER BY year_month) AS i, count(*) OVER () AS n FROM periods),
halves AS (
    SELECT avg(conversion) FILTER (WHERE i <= n // 2) AS first_half,
           avg(conversion) FILTER (WHERE i > n // 2) AS second_half
    FROM ranked)
SELECT first_half, second_half, CASE WHEN second_half > first_half THEN 'up' ELSE 'down' END AS direction,
       abs(second_half - first_half) * 100.0::DOUBLE AS gap_points
FROM halves
"""

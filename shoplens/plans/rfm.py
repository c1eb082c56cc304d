"""RFM segmentation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import rfm
from shoplens.plans.common import TABLES_SQL, Inputs, pct_sql
from shoplens.sources.sinks import write_and_read, write_parquet

VALUE_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "segment", "country", "is_churned"]


def _values(inp: Inputs) -> DataFrame:
    return rfm.rfm_values(inp.done(), inp.stored("shoppers"))


def _staged_values(inp: Inputs, job: str) -> DataFrame:
    """Per-buyer values written once and read back.

    The quantile edges take several passes and the scores and profile read
    the values again; reading a table with one row per buyer keeps each of
    them from aggregating all order lines anew.
    """
    return write_and_read(_values(inp), inp.out("staged", job, "rfm_values"))


def rfm_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per buyer with segment, country and churn flag."""
    return _values(Inputs(spark, data_dir)).select(*VALUE_COLUMNS)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile scores and their sum per buyer."""
    return rfm.rfm_scores(_staged_values(Inputs(spark, data_dir), "rfm_scores"))


def rfm_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers at each recency, frequency and monetary score."""
    return rfm.rfm_score_distribution(rfm_scores(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's segment from the ordered score rules."""
    return rfm.rfm_segments(rfm_scores(spark, data_dir)).select(
        "customer_id", "r", "f", "m", "rfm_sum", "segment_name"
    )


def _profile(inp: Inputs) -> DataFrame:
    values = _staged_values(inp, "rfm_profile")
    return rfm.rfm_segment_profile(rfm.rfm_segments(rfm.rfm_scores(values)), values)


def rfm_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean values, gmv and churn rate per RFM segment."""
    return _profile(Inputs(spark, data_dir))


def rfm_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM segments ranked for marketing attention by value, churn and size."""
    return rfm.rfm_priority(_profile(Inputs(spark, data_dir)))


def rfm_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marketing playbook text for each segment present."""
    return rfm.rfm_playbook(_profile(Inputs(spark, data_dir)))


def rfm_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-buyer values, scores and segment; profile, playbook, priority and score counts written beside it.

    The cleaned inputs and the per-buyer values are staged once; the
    segmented buyers are written next and every summary reads that table, so
    the quantile edges are computed once.
    """
    inp = Inputs(spark, data_dir).materialize("rfm_segmentation", "lines", "shoppers")
    values = _staged_values(inp, "rfm_segmentation")
    segmented = rfm.rfm_segments(rfm.rfm_scores(values))
    seg = write_and_read(segmented, inp.out("reports", "rfm", "segments"))
    profile = rfm.rfm_segment_profile(seg, values)
    write_parquet(profile, inp.out("reports", "rfm", "rfm_segment_profile"))
    write_parquet(rfm.rfm_playbook(profile), inp.out("reports", "rfm", "rfm_playbook"))
    write_parquet(rfm.rfm_priority(profile), inp.out("reports", "rfm", "rfm_priority"))
    write_parquet(rfm.rfm_score_distribution(seg), inp.out("reports", "rfm", "rfm_score_distribution"))
    return seg.select(
        "customer_id", "recency", "frequency", "monetary", "r", "f", "m", "rfm_sum", "segment_name"
    )


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

_VALUES = """
, rl AS (SELECT * FROM done WHERE customer_id IS NOT NULL),
ref AS (SELECT max(transaction_ts) + INTERVAL 1 DAY AS now FROM rl),
per AS (
    SELECT customer_id, CAST(greatest(datediff('second', max(transaction_ts), (SELECT now FROM ref)) // 86400, 1)
                             AS INTEGER) AS recency,
           count(DISTINCT transaction_id) AS frequency, sum(total_amount)::DOUBLE AS monetary
    FROM rl GROUP BY customer_id),
vals AS (
    SELECT p.*, s.segment, s.country, s.is_churned, s.lifetime_value::DOUBLE AS lifetime_value
    FROM per p LEFT JOIN shop s USING (customer_id))
"""


def _score_sql(col: str) -> str:
    e = f"{col}_e"
    inner_q = " + ".join(f"CASE WHEN {e}[{i}] < {col} THEN 1 ELSE 0 END" for i in range(2, 6))
    step = f"(({e}[6] - {e}[1]) / 5.0::DOUBLE)"
    inner_w = " + ".join(f"CASE WHEN {e}[1] + {k}.0::DOUBLE * {step} < {col} THEN 1 ELSE 0 END" for k in range(1, 5))
    return (
        f"CAST(CASE WHEN len(list_distinct({e})) = 6 THEN 1 + {inner_q} "
        f"WHEN {e}[1] = {e}[6] THEN 3 ELSE 1 + {inner_w} END AS INTEGER)"
    )


_SCORES = _VALUES + f"""
, edges AS (
    SELECT quantile_cont(recency::DOUBLE, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS recency_e,
           quantile_cont(frequency::DOUBLE, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS frequency_e,
           quantile_cont(monetary, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS monetary_e
    FROM vals),
sc AS (
    SELECT customer_id, recency, frequency, monetary, 6 - {_score_sql('recency')} AS r,
           {_score_sql('frequency')} AS f, {_score_sql('monetary')} AS m
    FROM vals, edges),
scores AS (SELECT *, r + f + m AS rfm_sum FROM sc),
segs AS (
    SELECT *, CASE
        WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'champion'
        WHEN r >= 4 AND f >= 3 AND m >= 3 THEN 'loyal'
        WHEN r >= 4 AND f <= 2 AND m >= 4 THEN 'high_spend_new'
        WHEN r >= 4 AND f <= 2 AND m <= 3 THEN 'new'
        WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'promising'
        WHEN r <= 2 AND f >= 4 AND m >= 4 THEN 'high_value_win_back'
        WHEN r <= 2 AND f >= 3 AND m >= 3 THEN 'at_risk'
        WHEN r <= 2 AND f >= 2 AND m >= 2 THEN 'about_to_lapse'
        WHEN r <= 2 AND f <= 1 AND m >= 3 THEN 'one_time_big_spender'
        WHEN r <= 2 AND f <= 1 AND m <= 2 THEN 'lost'
        ELSE 'general' END AS segment_name
    FROM scores),
profile AS (
    SELECT *, CAST(row_number() OVER (ORDER BY customers DESC, segment_name) AS INTEGER) AS rank FROM (
        SELECT s.segment_name, count(*) AS customers, {pct_sql('count(*)', 'sum(count(*)) OVER ()')} AS customer_pct,
               avg(s.recency) AS mean_recency, avg(s.frequency) AS mean_frequency, avg(s.monetary) AS mean_monetary,
               sum(s.monetary) AS gmv, {pct_sql('sum(s.monetary)', 'sum(sum(s.monetary)) OVER ()')} AS gmv_pct,
               avg(v.is_churned) AS churn_rate
        FROM segs s JOIN vals v USING (customer_id) GROUP BY s.segment_name) t)
"""

RFM_VALUES_SQL = TABLES_SQL + _VALUES + """
SELECT customer_id, recency, frequency, monetary, segment, country, is_churned FROM vals
"""

RFM_SCORES_SQL = TABLES_SQL + _SCORES + "SELECT * FROM scores"

RFM_SEGMENTS_SQL = TABLES_SQL + _SCORES + "SELECT customer_id, r, f, m, rfm_sum, segment_name FROM segs"

RFM_SEGMENTATION_SQL = TABLES_SQL + _SCORES + """
SELECT customer_id, recency, frequency, monetary, r, f, m, rfm_sum, segment_name FROM segs
"""

RFM_SCORE_DISTRIBUTION_SQL = TABLES_SQL + _SCORES + """
SELECT 'r' AS measure, r AS score, count(*) AS customers FROM scores GROUP BY r
UNION ALL SELECT 'f', f, count(*) FROM scores GROUP BY f
UNION ALL SELECT 'm', m, count(*) FROM scores GROUP BY m
"""

RFM_SEGMENT_PROFILE_SQL = TABLES_SQL + _SCORES + "SELECT * FROM profile"

RFM_PRIORITY_SQL = TABLES_SQL + _SCORES + """
, pr AS (
    SELECT segment_name,
           0.5::DOUBLE * gmv_pct + 0.3::DOUBLE * (100.0::DOUBLE * coalesce(churn_rate, 0.0))
           - 0.2::DOUBLE * customer_pct AS priority_score
    FROM profile)
SELECT segment_name, priority_score,
       CAST(row_number() OVER (ORDER BY priority_score DESC, segment_name) AS INTEGER) AS rank
FROM pr
"""


def _text(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


RFM_PLAYBOOK_SQL = TABLES_SQL + _SCORES + """
, book AS (SELECT * FROM (VALUES """ + ", ".join(
    "(" + ", ".join(_text(v) for v in row) + ")" for row in rfm.PLAYBOOK
) + """) t(segment_name, strategy, cadence, offer, action, kpi))
SELECT p.segment_name, p.customers, b.strategy, b.cadence, b.offer, b.action, b.kpi
FROM profile p LEFT JOIN book b USING (segment_name)
"""

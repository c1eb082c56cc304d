"""Shared inputs of the jobs: raw tables and their cleaned forms, built lazily."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import cleaning
from shoplens.sources.raw import RawTables
from shoplens.sources.sinks import output_path, read_published, write_and_read


class Inputs:
    """Raw tables of one folder and the cleaned frames every job starts from.

    Properties build lazy plans; nothing is computed until a job writes or
    collects a result. With the session setting ``shoplens.inputs`` at
    ``curated``, cleaned tables come from the last preparation run instead of
    being cleaned again. ``shoplens.raw.format`` (``parquet`` or ``csv``) says
    how the raw tables are stored.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.curated = spark.conf.get("shoplens.inputs", "raw") == "curated"
        self.written: set[str] = set()
        self.raw = RawTables(spark, data_dir, spark.conf.get("shoplens.raw.format", "parquet"))

    @cached_property
    def lines(self) -> DataFrame:
        """Current order lines, status normalized, calendar fields added."""
        if self.curated:
            return self._published("order_lines", cleaning.curate_lines(self.raw.order_lines).columns)
        return cleaning.curate_lines(self.raw.order_lines)

    @cached_property
    def dated_lines(self) -> DataFrame:
        return self.lines.filter("transaction_ts IS NOT NULL")

    def done(self, require_ts: bool = True, require_customer: bool = False) -> DataFrame:
        return cleaning.done_lines(self.lines, require_ts, require_customer)

    @cached_property
    def shoppers(self) -> DataFrame:
        """Current shopper records, gender and country normalized."""
        if self.curated:
            return self._published("shoppers", cleaning.current_shoppers(self.raw.shoppers).columns)
        return cleaning.current_shoppers(self.raw.shoppers)

    @cached_property
    def products(self) -> DataFrame:
        if self.curated:
            return self._published("products", cleaning.clean_products(self.raw.products).columns)
        return cleaning.clean_products(self.raw.products)

    @cached_property
    def sessions(self) -> DataFrame:
        if self.curated:
            return self._published("web_sessions", cleaning.curate_sessions(self.raw.web_sessions).columns)
        return cleaning.curate_sessions(self.raw.web_sessions)

    @cached_property
    def reviews(self) -> DataFrame:
        return cleaning.dedup_reviews(self.raw.reviews)

    def _published(self, table: str, columns: list[str]) -> DataFrame:
        return read_published(self.spark, self.out("curated", table)).select(*columns)

    def out(self, *parts: str) -> str:
        return output_path(self.spark, *parts)

    def materialize(self, job: str, *tables: str) -> "Inputs":
        """Write the cleaned ``tables`` (all if none is named) once and read them back for a job with several outputs.

        Each output then starts from files on shared storage instead of
        repeating the version deduplication and its shuffle, and a lost
        executor recomputes from those files rather than from the raw extracts.
        Curated inputs are files already.
        """
        if not self.curated:
            wanted = tables or ("lines", "shoppers", "products", "sessions")
            for name in [t for t in wanted if t not in self.written]:
                by_month = "year_month" if name in ("lines", "sessions") else None
                self.__dict__[name] = write_and_read(getattr(self, name), self.out("staged", job, name), by_month)
                self.written.add(name)
            self.__dict__.pop("dated_lines", None)
        return self

    def stored(self, table: str) -> DataFrame:
        """The cleaned ``table`` as a stored one, to be joined to larger tables.

        Spark knows the size of a stored table, so it broadcasts a small one. A
        large one is shuffled for the join itself, which lets Spark split the rows
        of a single customer or product over several tasks.
        """
        return getattr(self.materialize("joined", table), table)


# SQL (DuckDB) stating each job's expected result, over views named after the raw
# tables. This prelude states the cleaning rules once; each job's SQL appends
# its own common table expressions (", name AS (...)") or a final SELECT.
TABLES_SQL = """
WITH
line_versions AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id, line_no ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) t
    WHERE _rn = 1
),
cur AS (
    SELECT transaction_id, line_no, customer_id, product_id, transaction_ts, quantity, unit_price,
           total_amount, discount_applied, lower(trim(status)) AS status, payment_method, shipping_cost,
           CAST(year(transaction_ts) AS INTEGER) AS year,
           CAST(month(transaction_ts) AS INTEGER) AS month,
           CAST(quarter(transaction_ts) AS INTEGER) AS quarter,
           CAST(hour(transaction_ts) AS INTEGER) AS hour,
           strftime(transaction_ts, '%Y-%m') AS year_month,
           CAST(isodow(transaction_ts) - 1 AS INTEGER) AS day_of_week,
           dayname(transaction_ts) AS day_of_week_name,
           CAST(CASE WHEN transaction_ts IS NULL THEN NULL WHEN isodow(transaction_ts) >= 6 THEN 1 ELSE 0 END
                AS INTEGER) AS is_weekend
    FROM line_versions
),
done_any AS (SELECT * FROM cur WHERE status = 'completed'),
done AS (SELECT * FROM done_any WHERE transaction_ts IS NOT NULL),
shopper_versions AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS _rn
        FROM shoppers) t
    WHERE _rn = 1
),
shop AS (
    SELECT customer_id, signup_date, age,
           CASE WHEN lower(trim(gender)) IN ('m', 'male') THEN 'M'
                WHEN lower(trim(gender)) IN ('f', 'female') THEN 'F'
                WHEN lower(trim(gender)) = 'non-binary' THEN 'Non-binary'
                WHEN lower(trim(gender)) = 'prefer not to say' THEN 'Prefer not to say' END AS gender,
           upper(trim(country)) AS country, segment, is_churned, lifetime_value, email_opt_in, has_app,
           updated_at
    FROM shopper_versions
),
spelling_counts AS (
    SELECT trim(category) AS spelling, count(*) AS n FROM products WHERE category IS NOT NULL GROUP BY 1
),
spelling AS (
    SELECT lower(spelling) AS category_key, spelling AS category_clean FROM (
        SELECT *, row_number() OVER (PARTITION BY lower(spelling) ORDER BY n DESC, spelling) AS _rn
        FROM spelling_counts) t
    WHERE _rn = 1
),
prod AS (
    SELECT p.product_id, p.product_name, s.category_clean AS category, p.brand, p.price, p.avg_rating,
           p.num_ratings, p.stock_quantity, p.discount_pct, p.is_featured, p.weight_kg
    FROM products p LEFT JOIN spelling s ON lower(trim(p.category)) = s.category_key
),
sess AS (
    SELECT session_id, customer_id, session_start, lower(trim(device)) AS device, channel, duration_seconds,
           pages_viewed, converted, bounced, cart_additions,
           CAST(year(session_start) AS INTEGER) AS year,
           CAST(month(session_start) AS INTEGER) AS month,
           strftime(session_start, '%Y-%m') AS year_month,
           CAST(isodow(session_start) - 1 AS INTEGER) AS day_of_week,
           CAST(hour(session_start) AS INTEGER) AS hour,
           CAST(CASE WHEN isodow(session_start) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
    FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ingested_at) AS _rn
          FROM web_sessions) t
    WHERE _rn = 1
),
rev AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY review_date) AS _rn FROM reviews) t
    WHERE _rn = 1
)
"""


def pct_sql(num: str, den: str) -> str:
    """100 * num / den in doubles, as the jobs compute percents."""
    return f"(100.0::DOUBLE * ({num}) / ({den}))"


def round_sql(expr: str, digits: int = 2) -> str:
    """Halves-to-even rounding of a double on its scaled binary value."""
    scale = 10 ** digits
    return f"(round_even(({expr})::DOUBLE * {scale}, 0) / {scale})"


def correlation_sql(source: str, cols, digits: int | None = None, with_n: bool = True) -> str:
    """SELECT of Pearson r for every ordered pair of ``cols`` over rows of ``source`` where both are present."""
    parts = []
    for a in cols:
        for b in cols:
            y, x = f"{a}::DOUBLE", f"{b}::DOUBLE"
            valid = f"regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0"
            value = "1.0::DOUBLE" if a == b else f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))"
            r = f"CASE WHEN {valid} THEN {value} END"
            if digits is not None:
                r = round_sql(r, digits)
            n = f", CAST(regr_count({y}, {x}) AS BIGINT) AS n" if with_n else ""
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS r{n} FROM {source}")
    return "\nUNION ALL\n".join(parts)

"""Boilerplate lines of web sites: lines that stand on a large share of a host's pages.

The frequency of a line is relative to its site: the pages of the host that hold
it, divided by all pages of the host. A host can have only so many lines above a
given share, so the lines to drop are a short list per host, and the pages
themselves are never shuffled by line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import store

# As in a browser, a part that never ends hides the rest of the page.
HIDDEN = r"(?is)<(script|style|noscript|template)\b(?:.*?</\1\s*>|.*)|<!--(?:-?>|.*?-->|.*)"
BREAKS = r"(?i)<(?:/?(?:p|div|li|ul|ol|nav|article|section|header|footer|aside|main|table|tr|td|th|h[1-6]|title|head|body|html|pre|form|blockquote)\b[^>]*|br\b[^>]*)>"
TAGS = r"<[^>]*>"


def host_of(url: str = "url") -> Column:
    """The lower-case host of a URL, without user, port and a leading ``www.``; empty if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.coalesce(F.regexp_replace(host, r"^www\.", ""), F.lit(""))


def _replace_tags(text: Column, tags: str, by: str) -> Column:
    """Replace tags up to the last ``>``. What follows holds none, and a search there would start again at every ``<``."""
    def replaced(whole: Column) -> Column:
        rest = F.substring_index(whole, ">", -1)
        return F.concat(F.regexp_replace(F.left(whole, F.char_length(whole) - F.char_length(rest)), tags, by), rest)

    # An array of one element, so that the text is made once and not for every use.
    return F.get(F.transform(F.array(text), replaced), F.lit(0))


def visible_lines(html: str = "html") -> Column:
    """The non-blank lines of a page that a reader sees, white space reduced, in order.

    A script, style or comment that never ends hides the rest of the page. The
    time grows with the length of the page, however malformed it is.
    """
    shown = F.regexp_replace(F.coalesce(html, F.lit("")), HIDDEN, " ")
    lines = F.split(_replace_tags(_replace_tags(shown, BREAKS, "\n"), TAGS, ""), "\n")
    return F.filter(F.transform(lines, lambda x: F.trim(F.regexp_replace(x, r"\s+", " "))), lambda x: x != "")


def boilerplate_lines(pages: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """``_host`` and ``_dropped``: hashes of the lines on more than ``ratio`` of its pages, if at least ``least_pages``."""
    seen = pages.select("_host", F.explode(F.array_distinct(F.transform("_lines", lambda x: F.xxhash64(x)))).alias("_line"))
    counts = seen.groupBy("_host", "_line").agg(F.count(F.lit(1)).alias("_with")).filter(F.col("_with") >= least_pages)
    totals = pages.groupBy("_host").agg(F.count(F.lit(1)).alias("_pages"))
    return (
        counts.join(totals, "_host").filter(F.col("_with") > ratio * F.col("_pages"))
        .groupBy("_host").agg(F.collect_set("_line").alias("_dropped"))
    )


def drop_boilerplate(pages: DataFrame, ratio: float = 0.3, least_pages: int = 3) -> DataFrame:
    """Remove boilerplate lines from ``pages`` (``page_id``, ``url``, ``html``).

    Returns for every row ``page_id``, ``host``, ``text`` (the lines that stay,
    in order), ``n_lines`` and ``n_dropped``. A line goes if more than ``ratio``
    of the host's pages hold it, and at least ``least_pages``. A null page has
    no lines; pages without a host are treated as one site. Repeated rows count
    as pages of their own.
    """
    # Stored, as the lines are read twice and cost far more to find than to read.
    lined = store(pages.select("page_id", host_of().alias("_host"), visible_lines().alias("_lines")), "page_lines")
    frequent = store(boilerplate_lines(lined, ratio, least_pages), "boilerplate")
    known = F.coalesce("_dropped", F.array().cast("array<bigint>"))
    stays = F.filter("_lines", lambda x: ~F.array_contains(known, F.xxhash64(x)))
    return lined.join(frequent, "_host", "left").withColumn("_stays", stays).select(
        "page_id", F.col("_host").alias("host"), F.array_join("_stays", "\n").alias("text"),
        F.size("_lines").cast("long").alias("n_lines"), (F.size("_lines") - F.size("_stays")).cast("long").alias("n_dropped"))


# Over pages(page_id, host, lines), with the visible lines of each page.
BOILERPLATE_SQL = """
WITH lines AS (SELECT page_id, host, unnest(lines) AS line FROM pages),
seen AS (SELECT host, line, count(DISTINCT page_id) AS pages_with FROM lines GROUP BY ALL),
totals AS (SELECT host, count(*) AS pages FROM pages GROUP BY host),
dropped AS (SELECT host, line FROM seen JOIN totals USING (host) WHERE pages_with >= 3 AND pages_with > 0.3 * pages)
SELECT p.page_id, len(p.lines) AS n_lines,
       (SELECT count(*) FROM lines l SEMI JOIN dropped d ON l.host = d.host AND l.line = d.line
        WHERE l.page_id = p.page_id) AS n_dropped
FROM pages p
"""

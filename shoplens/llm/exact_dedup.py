"""Exact duplicates: rows whose texts are the same once white space is deleted.

Copies are merged in three steps: Spark first combines the copies that one task
sees, then those that share a digest and a salt, then the winners of all salts.
So no task receives all copies of a text, however many there are. Every step
groups by the whole text beside its digest; equal digests alone decide nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import keep_one_each, row_key

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: str) -> Column:
    """The column ``text`` with every ASCII white-space character deleted; null is empty."""
    out = F.coalesce(F.col(text), F.lit(""))
    for ch in WHITE_SPACE:
        out = F.replace(out, F.lit(ch), F.lit(""))
    return out


def _rows(docs: DataFrame) -> DataFrame:
    plain = docs.select(*row_key(), F.length(F.coalesce("text", F.lit(""))).alias("_chars"),
                        without_white_space("text").alias("_plain"))
    return plain.withColumns({"_digest": F.sha2("_plain", 256), "_plain_hash": F.xxhash64("_plain")})


def duplicate_groups(docs: DataFrame, salts: int = 32) -> DataFrame:
    """One row per distinct text: ``_digest``, ``_plain_hash``, ``_size`` and the row that stays.

    The longest original text stays (in code points), then the smallest id; a
    null id comes last. ``_id`` and ``_text_hash`` name that row.
    """
    best = F.struct((-F.col("_chars")).alias("shorter"), F.col("_id").isNull().alias("unnamed"), "_id", "_text_hash")
    salted = (
        _rows(docs).withColumn("_salt", F.pmod(F.xxhash64("_id", "_text_hash"), F.lit(salts)))
        .groupBy("_digest", "_salt", "_plain").agg(F.min(best).alias("_best"), F.count(F.lit(1)).alias("_size"))
    )
    whole = salted.groupBy("_digest", "_plain").agg(F.min("_best").alias("_best"), F.sum("_size").alias("_size"))
    return whole.select("_digest", F.xxhash64("_plain").alias("_plain_hash"), "_size", "_best._id", "_best._text_hash")


def find_duplicates(docs: DataFrame) -> DataFrame:
    """Say for every row of ``docs`` (``doc_id``, ``text``) which row stands for its text.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, the digest of the text without white space. A null text
    counts as empty. Of a row that occurs several times, one copy can be kept.
    Other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    groups = duplicate_groups(docs).select(
        "_digest", "_plain_hash", "_size", F.col("_id").alias("_keep_id"), F.col("_text_hash").alias("_keep_hash"))
    members = (
        _rows(docs).groupBy("_id", "_text_hash", "_digest", "_plain_hash").agg(F.count(F.lit(1)).alias("_copies"))
    )
    stays = F.col("_id").eqNullSafe(F.col("_keep_id")) & (F.col("_text_hash") == F.col("_keep_hash"))
    return (
        members.join(groups, ["_digest", "_plain_hash"])
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(F.col("_id").alias("doc_id"), F.col("_keep_id").alias("keep_id"), F.col("_size").alias("group_size"),
                (stays & (F.col("_copy") == 1)).alias("kept"), F.col("_digest").alias("text_sha256"))
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    return keep_one_each(docs, duplicate_groups(docs))


EXACT_DUPLICATES_SQL = r"""
WITH plain AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       row_number() OVER best = 1 AS kept,
       sha256(body) AS text_sha256
FROM plain
WINDOW best AS (PARTITION BY body ORDER BY chars DESC, doc_id ASC NULLS LAST)
"""

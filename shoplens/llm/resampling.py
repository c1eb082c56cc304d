"""Importance resampling: draw the documents whose words look most like a target corpus.

Every feature falls in one of a fixed number of buckets. What a bucket says for
the target is a number in an array, so a document is scored by adding up array
entries. The draw takes the highest noisy scores: a quantile sketch brackets the
cutoff, exact counts outside the bracket prove that it lies inside or widen the
bracket, and only the rows inside are sorted to find it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.stats import global_rank
from shoplens.llm.storage import store

_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8; none for a null."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def feature_buckets(words: list[bytes], longest: int, buckets: int) -> np.ndarray:
    """Bucket of every run of 1 to ``longest`` words, repeats included."""
    runs = [zlib.crc32(w) for w in words]
    for size in range(2, longest + 1):
        runs += [zlib.crc32(b" ".join(words[i:i + size])) for i in range(len(words) - size + 1)]
    return np.array(runs, np.int64) % buckets


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall in each bucket; tasks add up their own counts first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(words_of(text), longest, buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier a bucket is in the target, rounded down; one is added to every count."""
    buckets, n_source, n_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (n_source + buckets) / ((s + 1) * (n_target + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def score(docs: DataFrame, gains: np.ndarray, longest: int = 1, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``n_words`` of every row.

    The noise in ``score`` depends on the seed and the id alone (a null id counts
    as an empty one), so a repeated task draws the same.
    """
    @F.pandas_udf("n_features long, weight long, n_words long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(texts), 3), np.int64)
        for i, text in enumerate(texts):
            words = words_of(text)
            found = feature_buckets(words, longest, len(gains))
            out[i] = len(found), gains[found].sum(), len(words)
        return pd.DataFrame(out, columns=["n_features", "weight", "n_words"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    return docs.select("doc_id", weigh("text").alias("_w"), noise.alias("_noise")).select(
        "doc_id", "_w.n_features", "_w.weight", (F.col("_w.weight") + F.col("_noise")).alias("score"), "_w.n_words")


def bracket(rows: DataFrame, column: str, wanted: int, total: int, slack: float = 0.001) -> tuple[int, int, int]:
    """Values ``low`` and ``high`` of ``column`` between which the ``wanted``-th highest of ``total`` lies.

    Also returns how many rows lie above ``high``. A sketch proposes the two
    values; rows are then counted exactly, and the bracket is widened until the
    counts prove it right.
    """
    place = 1 - wanted / total
    while True:
        ends = [max(0.0, place - slack), min(1.0, place + slack)]
        low, high = rows.agg(F.percentile_approx(column, ends, int(2 / slack) + 1)).first()[0]
        low, high = (None if ends[0] == 0 else low), (None if ends[1] == 1 else high)
        above = F.lit(False) if high is None else F.col(column) > high
        inside = ~above & (F.lit(True) if low is None else F.col(column) >= low)
        n_above, n_inside = rows.agg(F.count_if(above), F.count_if(inside)).first()
        if n_above < wanted <= n_above + n_inside:
            return low, high, n_above
        slack *= 4


def draw(scored: DataFrame, percent: int = 10, least_words: int = 20) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3, ... for the drawn rows, highest score first, null for the others.

    Of the rows with at least ``least_words`` words, ``percent`` percent are drawn
    (rounded down); equal scores go to the smaller id, a null id last.
    """
    fit = F.col("n_words") >= least_words
    total = scored.filter(fit).count()
    wanted = total * percent // 100
    none = F.lit(None).cast("long")
    if not wanted:
        return scored.withColumn("rank", none)
    low, high, n_above = bracket(scored.filter(fit), "score", wanted, total)
    order: list[Column] = [F.desc("score"), F.asc_nulls_last("doc_id")]
    above = fit & (F.lit(False) if high is None else F.col("score") > high)
    inside = fit & ~above & (F.lit(True) if low is None else F.col("score") >= low)
    middle = global_rank(scored.filter(inside), order, "_place")
    last = F.col("_place") <= wanted - n_above
    return (
        global_rank(scored.filter(above), order, "rank")
        .unionByName(middle.withColumn("rank", F.when(last, F.col("_place") + n_above)).drop("_place"))
        .unionByName(scored.filter(~above & ~inside).withColumn("rank", none))
    )


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw the rows of ``docs`` whose ``text`` is most like the texts of ``target``.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row. A
    word is a run of digits, letters and characters beyond ASCII, with A-Z
    lower-cased. A null or empty text has no features and weighs 0. Repeated rows
    are drawn each on their own; other columns are ignored. Without target texts
    every bucket is judged by the added one alone.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = store(score(docs, gains, longest, seed), "resampling-scores")
    return draw(scored, percent, least_words).select("doc_id", "n_features", "weight", "score", "rank")

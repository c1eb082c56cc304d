"""Token counts of whole texts, with huge ones encoded in overlapping chunks.

A text longer than a chunk is never encoded at once. Each chunk starts inside
the one before; where both have a boundary that is known to hold in the whole
text, the counts are spliced. If the overlap has no such place, it is widened
until one appears or the next chunk covers all of the one before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tokenization import load

CHUNK = 200_000
OVERLAP = 2_000
BATCH_CHARS = 500_000


def count_long(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, encoded about ``chunk`` characters at a time."""
    start, end, width = 0, min(chunk, len(text)), overlap
    total = spliced = 0  # tokens counted so far; tokens of this chunk that earlier chunks have counted
    n, places, before = tokenizer.boundaries(text[:end])
    while end < len(text):
        next_start, next_end = max(start, end - width), min(len(text), end + max(chunk, end - start))
        m, next_places, next_before = tokenizer.boundaries(text[next_start:next_end])
        _, i, j = np.intersect1d(places + start, next_places + next_start, return_indices=True)
        later = np.flatnonzero(before[i] >= spliced)
        if next_start > start and not len(later):
            width *= 2
            continue
        if next_start > start:
            at = later[len(later) // 2]
            total += int(before[i[at]]) - spliced
            spliced = int(next_before[j[at]])
        start, end, width, n, places, before = next_start, next_end, overlap, m, next_places, next_before
    return total + n - spliced


def _batches(texts: list[str]) -> Iterator[list[str]]:
    batch, size = [], 0
    for t in texts:
        if size + len(t) > BATCH_CHARS and batch:
            yield batch
            batch, size = [], 0
        batch.append(t)
        size += len(t)
    if batch:
        yield batch


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048, chunk: int = CHUNK,
                 overlap: int = OVERLAP) -> DataFrame:
    """Count the tokens of every ``text``: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    ``tokenizer_path`` is a file that every executor can read. No special tokens
    are added. A null text counts as empty; repeated rows are counted each, and
    other columns are ignored.
    """
    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = load(tokenizer_path)
        for series in texts:
            values = series.fillna("").tolist()
            short = [t for t in values if len(t) <= chunk]
            counts = iter([n for batch in _batches(short) for n in tokenizer.counts(batch)])
            yield pd.Series([next(counts) if len(t) <= chunk else count_long(tokenizer, t, chunk, overlap)
                             for t in values], dtype="int64")
        tokenizer.forget_rare()

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > limit)

"""Benchmark decontamination: find test passages in a training corpus with a positional index.

The index is cut into segments, each holding the postings of its own documents:
for every word that occurs in the test items, the places where it stands. A
passage is found by taking the places of its rarest word and intersecting them,
shifted by the distance between the words, with those of the next rarest, until
a word is missing or all are there. Exact and near occurrences come out of the
same pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import drop_rows, row_key, store
from shoplens.llm.words import word_hashes

WINDOW = 10
SEGMENT_WORDS = 1_000_000
BLOCK_WORDS = 1_000_000
GAP = 64


def item_blocks(items: DataFrame, limit: int = BLOCK_WORDS) -> Iterator[list[tuple[str, np.ndarray]]]:
    """Test items as (id, word hashes), in blocks of about ``limit`` words; at least one block, perhaps empty."""
    block, size, yielded = [], 0, False
    for row in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        words = word_hashes(row[1])
        if len(words):
            block.append((row[0], words))
            size += len(words)
        if size >= limit:
            yield block
            block, size, yielded = [], 0, True
    if block or not yielded:
        yield block


def index_documents(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Positional index of ``docs`` for the sorted word hashes ``terms``, one row per segment.

    ``ids``, ``text_hashes``, ``n_words`` and ``firsts`` (the place of its first
    word) describe the documents; ``counts`` has the number of places of each
    term and ``places`` all of them, term by term, in order.
    """
    def segment(rows: list[tuple], n: int) -> pd.DataFrame:
        words = [r[2] for r in rows]
        sizes = np.array([len(w) for w in words], np.int64)
        firsts = np.concatenate([[0], np.cumsum(sizes + GAP)[:-1]])
        found, where = [], []
        for first, w in zip(firsts, words):
            at = np.searchsorted(terms, w)
            hit = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == w) if len(terms) else np.zeros(0, np.int64)
            found.append(at[hit])
            where.append(hit + first)
        term, place = np.concatenate(found), np.concatenate(where)
        order = np.argsort(term, kind="stable")
        return pd.DataFrame([{
            "segment": f"{TaskContext.get().partitionId()}-{n}", "ids": [r[0] for r in rows],
            "text_hashes": [r[1] for r in rows], "n_words": sizes, "firsts": firsts,
            "counts": np.bincount(term, minlength=len(terms)).astype(np.int32).tobytes(),
            "places": place[order].astype(np.int64 if firsts[-1] + sizes[-1] >= 2**31 else np.int32).tobytes(),
        }])

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size, n = [], 0, 0
        for batch in batches:
            for doc_id, text_hash, text in zip(batch["_id"].astype(object), batch["_text_hash"], batch["text"]):
                words = word_hashes(text)
                rows.append((None if pd.isna(doc_id) else doc_id, text_hash, words))
                size += len(words) + GAP
                if size >= SEGMENT_WORDS:
                    yield segment(rows, n)
                    rows, size, n = [], 0, n + 1
        if rows:
            yield segment(rows, n)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(*row_key(), "text").mapInPandas(
        build, f"segment string, ids array<{kind}>, text_hashes array<long>, n_words array<long>, "
               "firsts array<long>, counts binary, places binary")


def passage_places(postings: list[np.ndarray], slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of a passage, given the places of each of its words; whether each is exact.

    In a near occurrence every word stands within ``slop`` words of its place.
    """
    rarest = sorted(range(len(postings)), key=lambda i: len(postings[i]))
    starts = postings[rarest[0]].astype(np.int64) - rarest[0]
    far = np.zeros(len(starts), np.int64)
    for i in rarest[1:]:
        if not len(starts):
            break
        places = postings[i]
        target = starts + i
        at = np.searchsorted(places, target)
        after = np.abs(places[np.minimum(at, len(places) - 1)] - target)
        before = np.abs(places[np.maximum(at - 1, 0)] - target)
        near = np.minimum(after, before)
        keep = near <= slop
        starts, far = starts[keep], np.maximum(far, near)[keep]
    return starts, far == 0


def search(index: DataFrame, items: list[tuple[str, np.ndarray]], terms: np.ndarray, window: int = WINDOW,
           slop: int = 0) -> DataFrame:
    """Occurrences of the items' passages: ``_id``, ``_text_hash``, ``item``, ``first``, ``last``, ``exact``.

    A passage is any ``window`` consecutive words of an item, or the whole item
    if it is shorter. Exact occurrences that touch are joined into one row, from
    word ``first`` to word ``last`` of the document. A near one gives no words.
    """
    passages: dict[tuple, list[int]] = {}
    for i, (_, words) in enumerate(items):
        at = np.searchsorted(terms, words)
        for s in range(max(1, len(words) - window + 1)):
            passages.setdefault(tuple(at[s:s + window].tolist()), []).append(i)
    by_width: dict[int, list[tuple]] = {}
    for p in passages:
        by_width.setdefault(len(p), []).append(p)

    def occurrences(row) -> Iterator[tuple]:
        counts = np.frombuffer(row.counts, np.int32)
        ends = np.cumsum(counts, dtype=np.int64)
        places = np.frombuffer(row.places, np.int32 if len(row.places) == 4 * counts.sum(dtype=np.int64) else np.int64)
        firsts = np.asarray(row.firsts)
        hits: dict[tuple[int, int], list] = {}
        for width, group in by_width.items():
            present = np.flatnonzero((counts[np.array(group)] > 0).all(axis=1))
            for k in present:
                passage = group[k]
                starts, exact = passage_places([places[ends[t] - counts[t]:ends[t]] for t in passage], slop)
                docs = np.searchsorted(firsts, starts + slop, side="right") - 1
                for start, doc, is_exact in zip(starts.tolist(), docs.tolist(), exact.tolist()):
                    for i in passages[passage]:
                        hits.setdefault((doc, i), []).append((start - int(firsts[doc]), width, is_exact))
        for (doc, i), found in hits.items():
            key = row.ids[doc], row.text_hashes[doc], items[i][0]
            spans = sorted({(s, s + w - 1) for s, w, is_exact in found if is_exact})
            if len({s for s, _, is_exact in found if not is_exact}):
                yield *key, None, None, False
            while spans:
                first, last = spans.pop(0)
                while spans and spans[0][0] <= last + 1:
                    last = max(last, spans.pop(0)[1])
                yield *key, first, last, True

    columns = ["_id", "_text_hash", "item", "first", "last", "exact"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield pd.DataFrame(list(occurrences(row)), columns=columns, dtype=object)

    kind = index.schema["ids"].dataType.elementType.simpleString()
    return index.mapInPandas(run, f"_id {kind}, _text_hash long, item string, first long, last long, exact boolean")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 2) -> DataFrame:
    """Mark the words of ``docs`` that repeat a passage of ``items`` (``item_id``, ``text``).

    Returns for every row of ``docs``: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside an exact occurrence), ``n_items``, ``items_sha256``
    (of the item ids found, sorted as strings and joined by commas),
    ``contaminated``, and ``n_near`` (items found nearly but not exactly) and
    ``text_hash``, which tells rows of the same id apart. Null and empty texts
    have no words. Items without words are never found; items
    that share an id count once. Items are searched in blocks of bounded size.
    """
    sizes, matches = None, None
    for block in item_blocks(items):
        terms = np.unique(np.concatenate([w for _, w in block])) if block else np.zeros(0, np.uint64)
        index = store(index_documents(docs, terms), "positions")
        sizes = sizes if sizes is not None else index.select(
            F.explode(F.arrays_zip("ids", "text_hashes", "n_words")).alias("d")).select("d.*")
        found = search(index, block, terms, window, slop)
        matches = found if matches is None else matches.unionByName(found)
    covered = F.flatten(F.transform("_spans", lambda s: F.sequence(s["first"], s["last"])))
    summary = store(matches, "passages").groupBy("_id", "_text_hash").agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("_items"),
        F.collect_set(F.when(~F.col("exact"), F.col("item"))).alias("_near"),
        F.collect_set(F.when(F.col("exact"), F.struct("first", "last"))).alias("_spans"),
    ).withColumn("_hit", F.size(F.array_distinct(covered)).cast("long"))
    same = F.col("ids").eqNullSafe(F.col("_id")) & (F.col("text_hashes") == F.col("_text_hash"))
    none = F.array().cast("array<string>")
    found = F.coalesce("_items", none)
    return sizes.join(summary, same, "left").select(
        F.col("ids").alias("doc_id"), "n_words", F.coalesce("_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(found).cast("long").alias("n_items"), F.sha2(F.concat_ws(",", found), 256).alias("items_sha256"),
        (F.coalesce("_hit", F.lit(0)) > 0).alias("contaminated"),
        F.size(F.array_except(F.coalesce("_near", none), found)).cast("long").alias("n_near"),
        F.col("text_hashes").alias("text_hash"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the rows that repeat a passage of ``items``, columns unchanged."""
    found = find_contamination(docs, items, window, slop=0).filter("contaminated")
    return drop_rows(docs, found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text_hash")))

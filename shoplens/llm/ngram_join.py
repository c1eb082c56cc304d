"""Similarity join of documents on their word n-grams: MinHash banding, then exact verification.

Documents with the same set of n-grams form a class, and only one of each class
takes part in the search. Classes that agree on all rows of at least one band of
their MinHash signature are compared on their full sets of n-grams.

Pairs are never written out. Each band links its classes to the smallest of
them, which gives clusters that hold all candidate pairs. A cluster is dealt out
in blocks of bounded size, every two blocks meet in one task, and the task
returns a row for each class: how many documents it is linked to, and the group
that the links put it in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import keep_one_each, row_key, store
from shoplens.llm.words import mix, shingle_set

BLOCK_CLASSES = 1000
BLOCK_NGRAMS = 1_000_000


def choose_bands(threshold: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band that find pairs at ``threshold`` with probability ``recall``.

    Of all settings within ``most_hashes`` that reach the recall, the one with
    the longest bands brings up the fewest dissimilar pairs.
    """
    for rows in range(most_hashes, 0, -1):
        bands = most_hashes // rows
        if 1 - (1 - threshold ** rows) ** bands >= recall:
            while bands > 1 and 1 - (1 - threshold ** rows) ** (bands - 1) >= recall:
                bands -= 1
            return bands, rows
    raise ValueError(f"no banding within {most_hashes} hashes reaches a recall of {recall}")


def band_hashes(ngrams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of the MinHash signature of a non-empty set."""
    factors = (mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1))[:, None]
    least = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(ngrams), 512):
        np.minimum(least, (factors * ngrams[None, i:i + 512]).min(axis=1), out=least)
    total = np.arange(bands, dtype=np.uint64)
    for row in least.reshape(bands, rows).T:
        total = mix(total ^ row)
    return total.view(np.int64)


def signatures(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """``_id``, ``_text_hash``, ``_set`` (a digest of the n-gram set), ``_n`` and ``_bands`` of every row.

    A text without words has no n-grams; its digest is that of its id and text.
    """
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets, sizes, signs = [], [], []
            for row, text in zip(batch["_row"], batch["text"]):
                ngrams = shingle_set(text, size)
                sets.append(hashlib.blake2b(ngrams.tobytes() or row.encode(), digest_size=16).digest())
                sizes.append(len(ngrams))
                signs.append(band_hashes(ngrams, bands, rows) if len(ngrams) else [])
            yield pd.DataFrame({"_id": batch["_id"], "_text_hash": batch["_text_hash"], "_set": sets, "_n": sizes,
                                "_bands": signs})

    kind = docs.schema["doc_id"].dataType.simpleString()
    row = F.concat_ws(" ", F.col("_id").cast("string"), F.col("_text_hash").cast("string"))
    return docs.select(*row_key(), "text").withColumn("_row", row).mapInPandas(
        sign, f"_id {kind}, _text_hash long, _set binary, _n long, _bands array<long>")


def _classes(signed: DataFrame) -> DataFrame:
    """One row per n-gram set: its first document as ``_first``, and the number of documents."""
    first = F.struct(F.col("_id").isNull().alias("unnamed"), "_id", "_text_hash")
    return signed.groupBy("_set").agg(F.min(first).alias("_first"), F.count(F.lit(1)).alias("_copies"),
                                      F.first("_n").alias("_n"), F.first("_bands").alias("_bands"))


def candidate_clusters(classes: DataFrame) -> DataFrame:
    """``_set`` and ``_cluster`` of the classes that share a band with another; candidate pairs share a cluster."""
    banded = classes.select("_set", F.explode("_bands").alias("_band"))
    shared = store(banded.groupBy("_band").agg(F.min("_set").alias("_least"), F.max("_set").alias("_most"))
                   .filter("_least <> _most").select("_band", "_least"), "bands")
    links = banded.join(shared, "_band").filter("_set <> _least").select(F.col("_least").alias("a"), F.col("_set").alias("b"))
    return connected_groups(links.distinct()).select(F.col("node").alias("_set"), F.col("group").alias("_cluster"))


def compare_blocks(frame: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links among the classes of two blocks (``x`` and ``y``), or of one block where these are the same.

    Only classes that share a band are compared, on all their n-grams. With two
    blocks, links within a block are left to the task that has it alone.
    """
    bands = np.stack(frame["_bands"].to_numpy())
    sets = [np.frombuffer(b, np.uint64) for b in frame["_ngrams"]]
    sizes = np.array([len(s) for s in sets], np.int64)
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    block, copies = frame["_block"].to_numpy(), frame["_copies"].to_numpy()
    alone = frame["x"].iloc[0] == frame["y"].iloc[0]
    linked = np.zeros((len(frame), len(frame)), bool)
    mark = np.zeros(int(ids.max()) + 1, np.int32)
    for i in range(len(frame) - 1):
        rest = slice(i + 1, None)
        near = (bands[rest] == bands[i]).any(axis=1)
        near &= np.minimum(sizes[rest], sizes[i]) >= threshold * np.maximum(sizes[rest], sizes[i])
        near &= alone | (block[rest] != block[i])
        at = np.flatnonzero(near) + i + 1
        if not len(at):
            continue
        own = ids[firsts[i]:firsts[i] + sizes[i]]
        mark[own] = 1
        lengths = sizes[at]
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        theirs = np.arange(lengths.sum()) + np.repeat(firsts[at] - starts, lengths)
        common = np.add.reduceat(mark[ids[theirs]], starts)
        mark[own] = 0
        found = at[common >= threshold * (sizes[i] + lengths - common)]
        linked[i, found] = linked[found, i] = True
    group = np.arange(len(frame))
    while True:
        least = np.minimum(group, np.where(linked, group, len(frame)).min(axis=1))
        least = least[least]
        if (least == group).all():
            break
        group = least
    keys = frame["_set"].to_numpy()
    out = pd.DataFrame({"_set": keys, "_others": linked @ copies, "_linked_to": keys[group]})
    return out[out["_others"] > 0]


def verified_links(docs: DataFrame, classes: DataFrame, threshold: float, size: int) -> DataFrame:
    """``_set``, ``_others`` (documents of other classes linked to it) and ``_linked_to``, a class of the same group.

    A class has a row for each pair of blocks in which it has links. Only
    documents that share a band with another are read again.
    """
    clusters = store(candidate_clusters(classes), "clusters")
    sized = clusters.join(classes.select("_set", "_n", "_copies", "_first", "_bands"), "_set")
    blocks = sized.groupBy("_cluster").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_CLASSES), F.ceil(F.sum("_n") / BLOCK_NGRAMS)).cast("int").alias("_blocks"))
    chosen = store(sized.join(blocks, "_cluster"), "chosen").select(
        "_set", "_cluster", "_blocks", "_copies", "_bands", F.col("_first._id").alias("_want_id"),
        F.col("_first._text_hash").alias("_want_hash"))
    same = F.col("_id").eqNullSafe(F.col("_want_id")) & (F.col("_text_hash") == F.col("_want_hash"))
    texts = docs.select(*row_key(), "text").join(chosen.select("_set", "_want_id", "_want_hash"), same).select("_set", "text")

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"_set": batch["_set"], "_ngrams": [shingle_set(t, size).tobytes() for t in batch["text"]]})

    sets = texts.mapInPandas(collect, "_set binary, _ngrams binary").dropDuplicates(["_set"])
    own = F.pmod(F.xxhash64("_set"), F.col("_blocks")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda other: F.struct(
        F.least(other, own).alias("x"), F.greatest(other, own).alias("y"), (own > other).cast("int").alias("_block")))
    dealt = sets.join(chosen, "_set").select(
        "_cluster", "_set", "_copies", "_bands", "_ngrams", F.explode(meetings).alias("_m")).select("*", "_m.*").drop("_m")
    return dealt.groupBy("_cluster", "x", "y").applyInPandas(
        lambda frame: compare_blocks(frame, threshold), "_set binary, _others long, _linked_to binary")


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` (its smallest node) for all nodes of the links ``a``, ``b``.

    Each round moves every node's links to its smallest neighbour, first from
    the larger and then from the smaller side, until each group is a star. The
    number of rounds grows with the logarithm of the longest chain. Every round
    is written to shared storage, and so are the smallest neighbours, which lets
    Spark split the links of a node that has very many.
    """
    edges, before = store(links.select("a", "b"), "edges"), None
    while True:
        for keeps_larger in (True, False):
            if keeps_larger:
                near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            else:
                near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            least = store(near.groupBy("a").agg(F.min("b").alias("_least")).withColumn("_least", F.least("a", "_least")), "least")
            joined = near.join(least, "a")
            moved = joined.filter("b > a" if keeps_larger else "b <> _least").select(F.col("b").alias("a"), F.col("_least").alias("b"))
            if not keeps_larger:
                moved = moved.unionByName(least.select("a", F.col("_least").alias("b")))
            edges = store(moved.filter("a <> b").distinct(), "edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("group"))
    return stars.unionByName(stars.select(F.col("group").alias("node"), "group").distinct())


def _groups(docs: DataFrame, threshold: float, size: int, recall: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    bands, rows = choose_bands(threshold, recall)
    signed = store(signatures(docs, size, bands, rows), "signatures")
    classes = store(_classes(signed), "classes")
    links = store(verified_links(docs, classes, threshold, size), "links")
    joined = links.filter("_set <> _linked_to").select(
        F.least("_set", "_linked_to").alias("a"), F.greatest("_set", "_linked_to").alias("b"))
    groups = connected_groups(joined)
    best = groups.join(classes.select(F.col("_set").alias("node"), "_first"), "node").groupBy("group").agg(
        F.min("_first").alias("_head"))
    heads = store(groups.join(best, "group").select(F.col("node").alias("_set"), "_head"), "heads")
    return signed, classes.join(heads, "_set", "left").withColumn("_head", F.coalesce("_head", "_first")), links


def link_near_duplicates(docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.998) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose word n-grams are similar.

    Returns for every row ``doc_id``, ``class_id`` (the smallest ``doc_id`` that
    a chain of links leads to), ``n_links`` (other rows with a Jaccard
    similarity of at least ``threshold``) and ``copy_of`` (the smallest
    ``doc_id`` with exactly the same n-grams). A text of fewer than ``size``
    words is one n-gram. A null text or one without words is like no other
    text; only rows that repeat it under the same id share its class.
    """
    signed, classes, links = _groups(docs, threshold, size, recall)
    others = links.groupBy("_set").agg(F.sum("_others").alias("_others"))
    about = store(classes.join(others, "_set", "left").select(
        "_set", F.col("_head._id").alias("class_id"), F.col("_first._id").alias("copy_of"),
        (F.coalesce("_others", F.lit(0)) + F.col("_copies") - 1).alias("n_links")), "near-duplicates")
    return signed.select(F.col("_id").alias("doc_id"), "_set").join(about, "_set").select(
        "doc_id", "class_id", "n_links", "copy_of")


def keep_one_per_group(docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.998) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id; columns unchanged."""
    _, classes, _ = _groups(docs, threshold, size, recall)
    return keep_one_each(docs, classes.filter(F.col("_head") == F.col("_first")).select("_first._id", "_first._text_hash"))

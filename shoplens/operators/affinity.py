"""Products that the same customers buy, over their whole history.

A customer who has bought the whole catalog would make a row for every pair of
products if pairs were written out. Instead, products are dealt out in blocks, and
a customer's product list goes once to each block that it touches. The task of a
block counts, for its own products, how many lists hold each other product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.joins import one_row
from shoplens.sources.sinks import write_and_read

BATCH_PAIRS = 2_000_000
COMMON = "product_id long, also_product_id long, common_buyers long, whole boolean"


def _counted(own: np.ndarray, other: np.ndarray, n: np.ndarray | None = None) -> pd.DataFrame:
    """Distinct pairs of ``own`` and ``other`` with how often each occurs, or the sum of ``n``."""
    ids, code = np.unique(np.concatenate([own, other]), return_inverse=True)
    pairs, at = np.unique(code[:len(own)] * len(ids) + code[len(own):], return_inverse=True)
    counts = np.bincount(at, n, len(pairs)).astype(np.int64)
    return pd.DataFrame({"product_id": ids[pairs // len(ids)], "also_product_id": ids[pairs % len(ids)], "common_buyers": counts})


def _pairs(own: np.ndarray, products: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of one of ``own`` with another of ``products``, some millions at a time."""
    step = max(1, BATCH_PAIRS // len(products))
    for i in range(0, len(own), step):
        a, b = np.repeat(own[i:i + step], len(products)), np.tile(products, len(own[i:i + step]))
        yield a[a != b], b[a != b]


def _common(batches: Iterator[pd.DataFrame], min_common: int) -> Iterator[pd.DataFrame]:
    """Common buyers of the pairs in ``batches`` of ``block``, ``whole``, ``own`` and ``products``.

    Pairs are added to the counts only when they are as many as these, so the counts
    are gone through a few times in all and not once for every few million pairs.
    """
    known: dict[tuple[int, bool], pd.DataFrame] = {}
    waiting: dict[tuple[int, bool], list] = {}

    def add(key: tuple[int, bool]) -> None:
        pairs = [np.concatenate(c) for c in zip(*waiting.pop(key))]
        found, before = _counted(*pairs), known.get(key)
        if before is not None:
            both = pd.concat([before, found])
            found = _counted(*(both[c].to_numpy() for c in found.columns))
        known[key] = found

    size, room = 0, BATCH_PAIRS
    for batch in batches:
        for row in batch.itertuples(index=False):
            for pair in _pairs(row.own, row.products):
                waiting.setdefault((row.block, row.whole), []).append(pair)
                size += len(pair[0])
                if size > room:
                    for key in list(waiting):
                        add(key)
                    size, room = 0, max(BATCH_PAIRS, sum(map(len, known.values())))
    for key in list(waiting):
        add(key)
    for (_, whole), found in known.items():
        enough = found[found["common_buyers"] >= min_common] if whole else found
        yield enough.assign(whole=whole)


def common_buyers(purchases: DataFrame, path: str, min_common: int, per_block: int = 200, most: int = 5_000_000) -> DataFrame:
    """``product_id``, ``also_product_id`` and ``common_buyers`` of all pairs that at least ``min_common`` customers buy.

    ``purchases`` has one row per ``customer_id`` and ``product_id``. A block holds
    about ``per_block`` products. One with more than ``most`` purchases is split by
    customer, and its counts are added up afterwards. Product lists are kept in
    ``path`` between the two steps.
    """
    n_products = purchases.select(F.approx_count_distinct("product_id")).first()[0]
    blocks = F.lit(n_products // per_block + 1)
    placed = purchases.withColumn("block", F.pmod(F.xxhash64("product_id"), blocks).cast("int"))
    sizes = placed.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias("parts"))
    lists = write_and_read(placed.groupBy("customer_id").agg(
        F.collect_list("product_id").alias("products"), F.collect_list("block").alias("blocks")), path)
    dealt = lists.withColumn("block", F.explode(F.array_distinct("blocks"))).join(F.broadcast(sizes), "block").select(
        "block", (F.col("parts") == 1).alias("whole"), F.pmod(F.xxhash64("customer_id"), "parts").alias("part"), "products",
        F.expr("filter(products, (p, i) -> blocks[i] = block)").alias("own"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _common(batches, min_common)

    parts = int(purchases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = dealt.repartition(parts, "block", "part").select("block", "whole", "products", "own").mapInPandas(count, COMMON)
    return (counts.groupBy("product_id", "also_product_id").agg(F.sum("common_buyers").alias("common_buyers"))
            .filter(F.col("common_buyers") >= min_common))


def also_bought(done: DataFrame, path: str, min_common: int = 5, k: int = 10, **sizes: int) -> DataFrame:
    """For each product the ``k`` others that its buyers buy most unusually often.

    ``done`` are completed lines with a customer. Lift compares the share of a
    product's buyers who also buy the other one with that share among all
    customers; pairs need ``min_common`` common buyers and a lift of 1 or more. Equal
    lifts go to the pair with more common buyers, then to the smaller product id.
    Lines without a product are left out. Intermediate tables are kept in ``path``,
    and ``sizes`` are passed to :func:`common_buyers`.
    """
    purchases = write_and_read(done.select("customer_id", "product_id").distinct(), path)
    customers = purchases.agg(F.count_distinct("customer_id").alias("customers"))
    purchases = purchases.filter("product_id IS NOT NULL")
    buyers = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    others = buyers.select(F.col("product_id").alias("also_product_id"), F.col("buyers").alias("also_buyers"))
    pairs = common_buyers(purchases, path, min_common, **sizes).join(buyers, "product_id").join(others, "also_product_id")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("common_buyers", "customers", "buyers", "also_buyers")}
    above, below = exact["common_buyers"] * exact["customers"], exact["buyers"] * exact["also_buyers"]
    best = Window.partitionBy("product_id").orderBy(
        F.desc(F.col("common_buyers") / F.col("also_buyers")), F.desc("common_buyers"), "also_product_id")
    return (
        pairs.crossJoin(one_row(customers)).filter(above >= below)
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        .select("product_id", "rank", "also_product_id", "common_buyers",
                (F.col("common_buyers") / F.col("buyers")).alias("confidence"),
                (above.cast("double") / below.cast("double")).alias("lift"))
    )

"""Best-fit packing: documents share fixed-length training sequences with as little waste as possible.

Documents are tokenized where they lie and cut only if longer than a sequence.
Pieces of one length are interchangeable, so best-fit decreasing needs no more
than the number of pieces of every length. That histogram has one entry per
possible length, whatever the size of the corpus: the plan is made from it
exactly, as if all pieces were placed one by one, and then applied to the rows
by their rank within their length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import store
from shoplens.llm.tokenization import load

PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long"


class RoomTree:
    """Segment tree over room left in a sequence: finds the least room that is open and large enough."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.size)

    def add(self, room: int, sequences: int) -> None:
        at = room + self.size
        while at:
            self.open[at] += sequences
            at //= 2

    def tightest(self, length: int) -> int | None:
        at = length + self.size
        if self.open[at]:
            return length
        while at > 1:
            if at % 2 == 0 and self.open[at + 1]:
                at += 1
                while at < self.size:
                    at = 2 * at if self.open[2 * at] else 2 * at + 1
                return at - self.size
            at //= 2
        return None


def plan_packing(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where best-fit decreasing puts the pieces of every length.

    A row says that the pieces of ``length`` with ranks from ``rank`` to
    ``rank + count`` go, one each, to the sequences from ``sequence`` on, at
    ``offset``. Sequences with the same room are handled as one range; the
    result is that of placing the pieces singly.
    """
    tree, ranges = RoomTree(capacity), defaultdict(list)
    plan, opened = [], 0

    def put(room: int, first: int, n: int) -> None:
        if n and room:
            ranges[room].append((first, n))
            tree.add(room, n)

    for length in sorted((k for k, n in histogram.items() if n), reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, fits = capacity, capacity // length
                first, n = opened, -(-left // fits)
                opened += n
            else:
                fits = room // length
                first, n = ranges[room].pop()
                tree.add(room, -n)
            full = min(n, left // fits)
            for layer in range(fits if full else 0):
                plan.append((length, rank, full, first, capacity - room + layer * length))
                rank += full
            left -= full * fits
            put(room - fits * length, first, full)
            if full < n and left:
                for layer in range(left):
                    plan.append((length, rank, 1, first + full, capacity - room + layer * length))
                    rank += 1
                put(room - left * length, first + full, 1)
                full, left = full + 1, 0
            put(room, first + full, n - full)
    return pd.DataFrame(plan, columns=["length", "rank", "count", "sequence", "offset"], dtype="int64")


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Tokenize every ``text`` and cut it into pieces of at most ``capacity`` tokens.

    Each document is its token ids followed by ``end_id``; a null text is empty
    and so has that one token. ``ids_crc32`` is the checksum of a piece's ids as
    little-endian unsigned 32-bit numbers.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load(tokenizer_path)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = np.append(tokenizer.ids(text or ""), np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    out.append((doc_id, piece, start, len(part), zlib.crc32(part)))
            frame = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield frame.astype({"doc_id": batch["doc_id"].dtype}) if len(frame) else frame
        tokenizer.forget_rare()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(cut, PIECES.format(id=kind))


def pack(pieces: DataFrame, capacity: int = 4096, salts: int = 0) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    The rows are written once first, so that a repeated task sees the same ones.
    Ranks within a length are counted in ``salts`` parts (by default as many as
    there are shuffle partitions), so a very common length is not ranked in one
    task. An empty table stays empty.
    """
    spark = pieces.sparkSession
    salts = salts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = pieces.columns
    rows = store(pieces.withColumn("_salt", F.pmod(F.xxhash64(*columns), F.lit(salts)).cast("int")), "pieces")
    counts = rows.groupBy("length", "_salt").count()
    earlier = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "_salt", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_base"))
    histogram = {r["length"]: r["n"] for r in rows.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_packing(histogram, capacity).sort_values(["length", "rank"], ignore_index=True)
    steps = {name: plan[name].to_numpy() for name in plan}
    order = steps["length"] << 48 | steps["rank"]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(order, length.to_numpy(np.int64) << 48 | rank.to_numpy(np.int64), side="right") - 1
        return pd.DataFrame({"sequence_id": steps["sequence"][at] + rank.to_numpy() - steps["rank"][at],
                             "offset": steps["offset"][at]})

    within = Window.partitionBy("length", "_salt").orderBy(*columns)
    ranked = rows.withColumn("_rank", F.row_number().over(within) - 1).join(bases, ["length", "_salt"])
    placed = ranked.withColumn("_place", place("length", F.col("_base") + F.col("_rank")))
    return placed.select(*columns, "_place.sequence_id", "_place.offset")

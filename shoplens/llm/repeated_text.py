"""Passages that stand in an earlier document already, found by sorting suffixes.

A passage counts as repeated if its bytes also start in a document with a smaller
id. Sorting every suffix of a corpus in one place is not possible, so the work is
dealt out by content. Each window of ``length`` bytes has a key: the least hash of the
short runs inside it. Equal windows have equal keys, and neighbouring windows
mostly share theirs, so a text falls into short stretches with one key each. Keys
found in one document alone are set aside; the other stretches meet in the task of
their key, where an external suffix sort brings equal windows together.

The number of tasks follows from the stretches that were found, so a task holds
about as many of a large corpus as of a small one. It sorts them in several turns,
as a sort takes many times the memory of its text. A key that very many documents
share is dealt to several tasks. What each of them
has left is then dealt by the text of the single window and sorted once more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import release_shuffles, shared_folder, store
from shoplens.llm.suffix_sort import suffixes_in_order
from shoplens.llm.words import mix

GRAM = 16
BLOCK = 1 << 16
BATCH_BYTES = 1 << 22
PIECES_IN_TASK = 250_000
TURNS = 5
LEAST_HOT = 2000
SYMBOLS = bytes(min(c + 1, 255) for c in range(256))  # UTF-8 has no byte 255, and 0 ends a string
STRETCHES = "_id long, _text_hash long, at int, key long"
PIECES = "shard int, hot boolean, _id long, _text_hash long, at int, piece binary"
FOUND = "_id long, _text_hash long, at int, until int, window binary"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _FACTOR)


def _run_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from every place on; the width doubles in each step."""
    out, width, factor = _BYTES[data], 1, np.array([_FACTOR])
    while width < GRAM:
        out = out[:-width] * factor + out[width:]
        width, factor = 2 * width, factor * factor
    return mix(out)


def stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, key and number of windows of every stretch: windows of ``length`` bytes in a row with one key.

    Starts are places in the joined ``texts``; no window crosses from one text to
    the next. A stretch has at most ``length`` windows, so even a text that repeats
    one character is cut.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    windows = np.maximum(sizes - length + 1, 0)
    whole = np.repeat(np.tile([True, False], len(texts)), np.column_stack([windows, sizes - windows]).ravel())
    starts, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    before, inside_before = np.uint64(0), False
    for offset in range(0, len(data) - length + 1, BLOCK):
        least = _run_hashes(data[offset:offset + BLOCK + length - 1])
        width, span = 1, length - GRAM + 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            least = np.minimum(least[:width - span], least[span - width:])
        inside = whole[offset:offset + len(least)]
        new = inside & (np.append(not inside_before, ~inside[:-1]) | (np.append(before, least[:-1]) != least))
        before, inside_before = least[-1], inside[-1]
        first = np.flatnonzero(new)
        starts.append(first + offset)
        keys.append(least[first])
    start = np.concatenate(starts)
    text_starts = np.cumsum(sizes) - sizes
    text = np.searchsorted(text_starts, start, side="right") - 1
    runs = np.minimum(np.append(start[1:], len(data)), (text_starts + windows)[text]) - start
    parts = -(-runs // length)
    within = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * length
    return (np.repeat(start, parts) + within, np.repeat((mix(np.concatenate(keys)) >> np.uint64(16)).astype(np.int64), parts),
            np.minimum(np.repeat(runs, parts) - within, length))


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _rows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with ``_id`` and ``_text_hash``, which name a text.

    A null id counts as larger than any other. Only ids that occur several times
    need the hash; elsewhere it is 0, which takes no room in a shuffle.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("_id"))
    several = store(rows.groupBy("_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1"), "repeated-ids")
    text_hash = F.when(F.col("_n").isNull(), F.lit(0)).otherwise(F.xxhash64("text"))
    return rows.join(several, "_id", "left").select("doc_id", "text", "_id", text_hash.alias("_text_hash"))


def _groups(batch: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, list[bytes], np.ndarray]]:
    """Rows of ``batch`` some megabytes at a time, with their texts in UTF-8 and where each starts once they are joined."""
    texts = [_bytes(t) for t in batch["text"]]
    starts = np.cumsum([0, *map(len, texts)])
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + BATCH_BYTES, side="right")) - 1)
        yield batch.iloc[first:last], texts[first:last], starts[first:last] - starts[first]
        first = last


def tasks_for(spark: SparkSession, pieces: int) -> int:
    """How many tasks sort ``pieces``: as many as any shuffle has, and more if one would get over ``PIECES_IN_TASK``."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-pieces // PIECES_IN_TASK))


def shared_pieces(texts: DataFrame, length: int, most: int, tasks: int) -> tuple[DataFrame, int]:
    """Stretches whose key occurs under several ids, with their text and the shard where all of their key meet.

    Also returns the number of tasks, which is ``tasks`` unless that is 0; each has
    ``TURNS`` shards. A key with more than ``most`` stretches is ``hot`` and goes to several
    shards; 0 stands for a tenth of what a task holds, ``LEAST_HOT`` at least.
    """
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, data, starts in _groups(batch):
                at, key, _ = stretches(data, length)
                row = np.searchsorted(starts, at, side="right") - 1
                yield pd.DataFrame({"_id": rows["_id"].to_numpy()[row], "_text_hash": rows["_text_hash"].to_numpy()[row],
                                    "at": at - starts[row], "key": key})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, data, starts in _groups(batch):
                at, key, windows = stretches(data, length)
                chosen = [np.unique(c) for c in rows["chosen"]]
                row = np.repeat(np.arange(len(rows)), [len(c) for c in chosen])
                places, parts = np.concatenate(chosen) >> 32, np.concatenate(chosen) & 0xFFFFFFFF
                here = np.searchsorted(at, places + starts[row])
                ids = rows["_id"].to_numpy()[row]
                yield pd.DataFrame({
                    "shard": (key[here] + ids % parts) % (tasks * TURNS), "hot": parts > 1, "_id": ids,
                    "_text_hash": rows["_text_hash"].to_numpy()[row], "at": places,
                    "piece": [data[r][a:a + n] for r, a, n in zip(row, places.tolist(), (windows[here] + length - 1).tolist())]})

    texts = texts.select("_id", "_text_hash", "text")
    found = texts.mapInPandas(keys, STRETCHES)
    repeated = store(found.groupBy("key").agg(F.min("_id").alias("first"), F.max("_id").alias("last"), F.count(F.lit(1)).alias("n"))
                     .filter("first < last").select("key", "n"), "repeated-keys")
    release_shuffles(texts.sparkSession)
    total = repeated.agg(F.sum("n")).first()[0] or 0
    tasks = tasks or tasks_for(texts.sparkSession, total)
    most = most or max(LEAST_HOT, total // tasks // 10)
    repeated = repeated.select("key", F.ceil(F.col("n") / most).alias("parts"))
    chosen = store(found.join(repeated, "key").groupBy("_id", "_text_hash").agg(
        F.collect_list(F.shiftleft(F.col("at").cast("long"), 32) + F.col("parts")).alias("chosen")), "repeated-stretches")
    release_shuffles(texts.sparkSession)
    return texts.join(chosen, ["_id", "_text_hash"]).mapInPandas(cut, PIECES), tasks


def _runs_of_equals(blocks: Iterator[np.ndarray], length: int) -> Iterator[np.ndarray]:
    """The same suffixes in blocks that never part two which agree in ``length`` bytes."""
    rest = None
    for block in blocks:
        rest = block if rest is None else np.concatenate([rest, block])
        last = int(np.flatnonzero(np.append(True, rest["shared"][1:] < length))[-1])
        if last:
            yield rest[:last]
            rest = rest[last:]
    if rest is not None:
        yield rest


def later_windows(pieces: list[bytes], ids: np.ndarray, length: int, folder: str, room: int) -> np.ndarray:
    """Places, in the joined ``pieces`` with one byte after each, of windows that a piece with a smaller id holds too."""
    text = np.frombuffer(b"\0".join([p.translate(SYMBOLS) for p in pieces]) + b"\0", np.uint8)
    owner = np.repeat(np.arange(len(pieces), dtype=np.int32), [len(p) + 1 for p in pieces])
    found = []
    for block in _runs_of_equals(suffixes_in_order(text, length, folder, room), length):
        new = block["shared"] < length
        new[0] = True
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(block)))
        several = np.repeat(sizes > 1, sizes)
        at, sizes = block["at"][several], sizes[sizes > 1]
        if len(at):
            holder = ids[owner[at]]
            earliest = np.minimum.reduceat(holder, np.cumsum(sizes) - sizes)
            found.append(at[holder > np.repeat(earliest, sizes)])
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)


def repeated_ranges(pieces: DataFrame, length: int, tasks: int, room: int) -> DataFrame:
    """Byte ranges of ``pieces`` that hold repeated windows, as ``at`` and ``until``; a task sorts its shards in turn.

    Of a hot piece, the windows not found to be repeated come as well, each with
    its text in ``window``, as other parts of its key may hold them.
    """
    folder = shared_folder(pieces.sparkSession, "suffixes")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches] or [pd.DataFrame({"shard": []})], ignore_index=True)
        for _, shard in rows.groupby("shard"):
            yield from find_in(shard.drop(columns="shard").reset_index(drop=True))

    def find_in(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        code, distinct = pd.factorize(rows.pop("piece"))
        rows["code"] = code
        ids = rows.groupby("code")["_id"].min().to_numpy()
        size = np.array([len(p) for p in distinct])
        start = np.cumsum(size + 1) - size - 1
        copy = rows["_id"].to_numpy() > ids[code]
        yield rows[copy].assign(until=rows["at"] + size[code], window=None)[["_id", "_text_hash", "at", "until", "window"]]

        rows = rows[~copy]
        later = later_windows(list(distinct), ids, length, folder, room)
        first = np.flatnonzero(np.diff(later, prepend=-2) != 1)
        begin, end = later[first], later[np.append(first[1:], len(later)) - 1] if len(later) else later
        piece = np.searchsorted(start, begin, side="right") - 1
        ranges = pd.DataFrame({"code": piece, "begin": begin - start[piece], "end": end - start[piece] + length})
        found = rows.merge(ranges, on="code")
        yield found.assign(at=found["at"] + found["begin"], until=found["at"] + found["end"], window=None)[
            ["_id", "_text_hash", "at", "until", "window"]]

        hot = np.unique(rows["code"][rows["hot"]])
        for some in np.array_split(hot, len(hot) // 2000 + 1):
            places = [(c, i, distinct[c][i:i + length]) for c in some for i in range(size[c] - length + 1)]
            single = pd.DataFrame(places, columns=["code", "begin", "window"]).astype({"code": int, "begin": int})
            single = single[~np.isin(start[single["code"]] + single["begin"], later)]
            found = rows.merge(single, on="code")
            yield found.assign(at=found["at"] + found["begin"], until=0)[["_id", "_text_hash", "at", "until", "window"]]

    return pieces.repartitionById(tasks, F.col("shard")).mapInPandas(find, FOUND)


def remove_repeats(docs: DataFrame, length: int = 50, most: int = 0, shards: int = 0, room: int = 20_000_000) -> DataFrame:
    """Remove from every ``text`` the bytes of each ``length``-byte string that also starts under a smaller ``doc_id``.

    Texts are taken as UTF-8. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs removed), ``kept_sha256`` and ``spans``, the runs as an array
    of starts and ends. ``doc_id`` must be a whole number; a null one counts as the
    largest. Rows with equal ids do not repeat each other. A null text is empty,
    and other columns are ignored. A key with over ``most`` stretches is dealt to
    several tasks, by default one with over a tenth of what a task holds. ``shards`` is
    how many tasks sort; by default it grows with the texts. ``room`` is how many suffixes a task keeps in memory.
    """
    spark = docs.sparkSession
    texts = _rows(docs)
    pieces, tasks = shared_pieces(texts, length, most, shards)
    found = store(repeated_ranges(pieces, length, tasks, room), "repeated-ranges")
    release_shuffles(spark)
    tasks = shards or tasks_for(spark, found.filter("until = 0").count())
    single = found.filter("window IS NOT NULL").select(
        F.pmod(F.xxhash64("window"), F.lit(tasks * TURNS)).cast("int").alias("shard"), F.lit(False).alias("hot"), "_id", "_text_hash",
        "at", F.col("window").alias("piece"))
    ranges = found.filter("window IS NULL").unionByName(repeated_ranges(single, length, tasks, room))
    spans = ranges.groupBy("_id", "_text_hash").agg(
        F.collect_list(F.shiftleft(F.col("at").cast("long"), 32) + F.col("until")).alias("spans"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<array<int>>")
    def without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, packed in zip(texts, spans):
            data, merged = _bytes(text), []
            for span in [] if packed is None else np.unique(packed).tolist():
                at, until = span >> 32, span & 0xFFFFFFFF
                if merged and at <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], until)
                else:
                    merged.append([at, until])
            kept, place = hashlib.sha256(), 0
            for at, until in [*merged, (len(data), len(data))]:
                kept.update(data[place:at])
                place = until
            out.append((len(data), sum(b - a for a, b in merged), len(merged), kept.hexdigest(), merged))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    joined = texts.join(spans, ["_id", "_text_hash"], "left")
    return joined.select("doc_id", without("text", "spans").alias("_r")).select("doc_id", "_r.*")

"""Word pairs and longer phrases that stand together far more often than their parts would suggest.

Every word of a text starts a window of up to four words. Sorting the windows of
the whole corpus puts equal beginnings next to each other, so one pass over the
sorted stream counts the phrases of every length, and no table of all phrases is
ever held. Only phrases that are frequent enough leave that pass. The counts of
their parts are then found by merge joins: the left part in the stream ordered
by beginnings, the right part in the stream ordered by endings.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import store

FLUSH_WORDS = 2_000_000
#: Between the words of a window: lower than any byte inside a word, so that equal beginnings stay together when sorted.
GAP = b"\t"
#: Bytes 0-8 could be part of a word; there they are written as this byte, which ends a piece and so is never in a word, and one more.
ESCAPE = b"\x0b"
_LOWER = bytes.maketrans(bytes(range(65, 91)) + b"\t.,;:!?\x0b\x0c\r", bytes(range(97, 123)) + b" " + b"\n" * 9)
WINDOWS = "part int, lang string, phrase binary, n long"
COUNTS = "lang string, phrase binary, words int, n long"


class _WordIds(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def _escaped(word: bytes) -> bytes:
    return word if min(word, default=32) > 8 else b"".join(ESCAPE + bytes([16 + c]) if c < 9 else bytes([c]) for c in word)


def _plain(phrase: Column) -> Column:
    """A phrase with blanks between its words and no escapes."""
    out = F.translate(phrase, GAP.decode(), " ")
    for c in range(9):
        out = F.replace(out, F.lit(ESCAPE.decode() + chr(16 + c)), F.lit(chr(c)))
    return out


def _windows(texts: list[bytes], longest: int) -> tuple[pa.Array, np.ndarray]:
    """Distinct windows of ``texts`` in sorted order, with how often each occurs."""
    known = _WordIds({b"\n": 0, b"": 1})
    words = b"\n".join(texts).translate(_LOWER).replace(b"\n", b" \n ").split(b" ")
    ids = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    del words
    vocabulary = [b"", b"", *map(_escaped, list(known)[2:])]
    order = np.array(sorted(range(len(vocabulary)), key=vocabulary.__getitem__))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    rank[0] = 0
    ids = np.append(rank[ids[ids != 1]], np.zeros(longest, np.int64))
    columns = [ids[:len(ids) - longest]]
    for k in range(1, longest):
        columns.append(np.where(columns[-1] == 0, 0, ids[k:len(ids) - longest + k]))
    columns = [c[columns[0] > 0] for c in columns]
    at = np.lexsort(columns[::-1])
    columns = [c[at] for c in columns]
    new = np.zeros(len(at), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    first = np.flatnonzero(new)
    spelled = pa.array([vocabulary[i] for i in order], pa.binary())
    parts = [spelled.take(pa.array(c[first])) for c in columns]
    return pc.binary_join_element_wise(*parts, GAP), np.diff(np.append(first, len(at)))


def windows(docs: DataFrame, longest: int = 4, limits: Sequence[tuple[str, bytes]] = ()) -> DataFrame:
    """``part``, ``lang``, ``phrase``, ``n``: windows of ``longest`` words, shorter where a piece of text ends.

    Equal windows are counted within a task first, so a window can come in
    several rows. ``part`` is the number of ``limits`` that are not above the row.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, texts in waiting.items():
                phrases, n = _windows(texts, longest)
                below = [bisect_left(phrases, p, key=lambda s: s.as_py()) if l == lang else 0 if l < lang else len(n) for l, p in limits]
                part = np.searchsorted(below, np.arange(len(n)), side="right")
                for i in range(0, len(n), 100_000):
                    some = slice(i, i + 100_000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part[some], pa.int32()), pa.array([lang] * len(n[some]), pa.string()), phrases[some],
                         pa.array(n[some], pa.int64())], ["part", "lang", "phrase", "n"])
            waiting.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                waiting.setdefault(lang, []).append(text.as_py())
                size += len(waiting[lang][-1])
                if size > 6 * FLUSH_WORDS:
                    yield from flush()
                    size = 0
        yield from flush()

    lang, text = F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.coalesce("text", F.lit(""))
    return docs.select(lang.alias("lang"), text.cast("binary").alias("text")).mapInArrow(cut, WINDOWS)


def _beginnings(longest: int, least: int):
    """A pass over sorted windows that gives the counts of all beginnings of 0 to ``longest`` words.

    A group that touches an edge of the partition may go on in the next one, so
    it is given whatever its count; the others only if they reach ``least``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # language and words of the row before
        open_groups = [None] * (longest + 1)  # [row, count, whether it touches the first edge]
        rows = []

        def close(k: int, edge: bool = False) -> None:
            group = open_groups[k]
            if group and (k == 0 or group[0][k]) and (edge or group[2] or group[1] >= least):
                rows.append((group[0][0], GAP.join(group[0][1:k + 1]), k, group[1]))

        def given() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [(), (), (), ()]
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.binary(), pa.int32(), pa.int64()))],
                ["lang", "phrase", "words", "n"])

        for batch in batches:
            if not batch.num_rows:
                continue
            n = batch["n"].to_numpy()
            flat = pc.split_pattern(batch["phrase"], GAP).flatten()
            columns = [batch["lang"], *[flat.take(pa.array(np.arange(k, len(flat), longest))) for k in range(longest)]]
            changed = np.zeros(len(n), bool)
            for k, column in enumerate(columns):
                changed[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
                changed[0] |= last is None or column[0].as_py() != last[k]
                starts = np.flatnonzero(changed)
                sums = np.add.reduceat(n, starts) if len(starts) else n[:0]
                before = int(n[:starts[0]].sum() if len(starts) else n.sum())
                if open_groups[k]:
                    open_groups[k][1] += before
                if len(starts):
                    close(k)
                    keep = np.flatnonzero(sums[:-1] >= least)
                    if last is None:
                        keep = np.union1d(keep, [0] if len(sums) > 1 else [])
                    for i in [*keep.astype(int), len(sums) - 1]:
                        row = [c[int(starts[i])].as_py() for c in columns[:k + 1]]
                        open_groups[k] = [row, int(sums[i]), last is None and i == 0]
                        if i < len(sums) - 1:
                            close(k)
            last = [c[-1].as_py() for c in columns]
            yield given()
        for k in range(longest + 1):
            close(k, edge=True)
        yield given()

    return count


def _limits(docs: DataFrame, longest: int, parts: int) -> list[tuple[str, bytes]]:
    """Places to cut the sorted windows in ``parts`` of similar size, judged by about 100 sampled windows a part.

    They only balance the work: all windows are counted wherever the cuts lie.
    """
    rows, characters = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    share = min(1.0, 50 * parts / max(1, rows))
    words = share * characters / 6
    some = windows(docs.sample(share, seed=1), longest).sample(min(1.0, 100 * parts / max(1.0, words)), seed=1).limit(1000 * parts)
    found = sorted((r["lang"].encode(), bytes(r["phrase"])) for r in some.select("lang", "phrase").collect())
    return [(lang.decode(), phrase) for lang, phrase in sorted({found[len(found) * i // parts] for i in range(1, parts)} if found else ())]


def phrase_counts(docs: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """``lang``, ``phrase``, ``words``, ``n``: phrases of 1 to ``longest`` words that occur ``least`` times or more.

    The row with 0 words holds the number of all words of the language.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limits = _limits(docs, longest, parts)
    ordered = windows(docs, longest, limits).repartitionById(len(limits) + 1, F.col("part")).sortWithinPartitions("lang", "phrase")
    counts = ordered.drop("part").mapInArrow(_beginnings(longest, least), COUNTS)
    return (counts.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words")
            .agg(F.sum("n").alias("n")).filter(F.col("n") >= least))


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)")


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, absorbed: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words are bound most closely.

    Texts are cut into pieces at punctuation and line ends and into words at
    blanks; only A-Z are lower-cased. A phrase of 2 to ``longest`` words that
    occurs ``a`` times and is cut in two parts with ``l`` and ``r`` occurrences
    scores 2,000,000 a / (l + r), rounded down; its weakest cut counts. A phrase
    is left out if a longer frequent one holds it in at least ``absorbed``
    percent of its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``. A null language is ``und``, a null text is
    empty, repeated rows count each time, and other columns are ignored.
    """
    counts = store(phrase_counts(docs, longest, least), "phrase-counts")
    phrases = counts.filter("words > 1").withColumnRenamed("n", "a")
    gap = GAP.decode()

    def part(name: str, count: str) -> DataFrame:
        """All counts, to be met by ``name``; merge joins read both sides in order of the phrase."""
        found = counts.filter("words > 0")
        return found.select("lang", F.col("phrase").alias(name), F.col("n").alias(count)).hint("merge")

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"left": F.call_function("substring_index", "phrase", F.lit(gap), "cut"),
                             "right": F.call_function("substring_index", "phrase", F.lit(gap), F.col("cut") - F.col("words"))})
    parted = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    score = F.expr("(2000000 * CAST(a AS decimal(20,0))) DIV (CAST(l AS decimal(20,0)) + CAST(r AS decimal(20,0)))")
    scored = (parted.groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("_weakest")))

    places = F.expr("flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), "
                    "start -> array_join(slice(_words, start, size), _gap))))")
    inner = (phrases.filter("words > 2").withColumns({"_words": F.split("phrase", gap), "_gap": F.lit(gap)})
             .select("lang", F.explode(places).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("_longer")))
    alone = scored.join(inner.hint("merge"), ["lang", "phrase"], "left").filter(
        F.col("_longer").isNull() | (100 * _exact("_longer") < absorbed * _exact("a")))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.filter("words = 0").select("lang", "n")
    named = alone.select("lang", _plain(F.col("phrase")).alias("phrase"), "a", "_weakest.l", "_weakest.r", "_weakest.score")
    ranked = named.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

"""License notices in documents: MinHash bands over overlapping windows, then exact containment.

A notice can only stand where one of a few words is found, because every notice
keeps one of them in most of its runs of five words. Around these words, windows
as long as each notice are signed with MinHash; a notice that shares a band with
a window is compared with it in full.

Versions of a license differ in little but their number, and licenses of one
family in little but a word. So a notice also needs its number in its place, and
where several licenses claim the same number in a text, the closest one has it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.license_notices import NOTICES
from shoplens.llm.storage import row_key, store

SHINGLE = 5
BLOCK = 512  # words of a text whose windows are made at a time
BANDS = 8  # of one row each: a pair with similarity 0.6 meets with probability 1 - 0.4**8 = 0.9993


SHORT_VERSION = r"(?<![a-z0-9])v(?:\. ?| )?(?=[0-9])"  # the v of "v3" and "v. 2.0"


def plain_words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", re.sub(SHORT_VERSION, "version ", text.lower()))


def number_in_place(words: list[str]) -> tuple[int, list[str], list[tuple[int, str]]]:
    """Place and words of a notice's first number, without closing zeros, and the three words on either side by their distance."""
    first = next((i for i, w in enumerate(words) if w.isdigit()), len(words))
    end = first
    while end < len(words) and words[end].isdigit():
        end += 1
    while end > first + 1 and words[end - 1] == "0":
        end -= 1
    beside = [*range(max(0, first - 3), first), *range(end, min(len(words), end + 3))]
    return first, words[first:end], [(i - first, words[i]) for i in beside]


def number_position(words: Column) -> Column:
    """Where the ``number`` of a notice stands in ``words`` with two of its neighbours ``beside`` it; null if nowhere."""
    def in_place(i: Column) -> Column:
        near = F.filter("beside", lambda b: F.get(words, i + b["distance"]) == b["word"])
        return (F.slice(words, i + 1, F.size("number")) == F.col("number")) & (F.size(near) >= 2)

    return F.get(F.filter(F.sequence(F.lit(0), F.size(words) - 1), in_place), F.lit(0))


def anchor_words(notices: list[tuple[str, str]], threshold: float) -> list[str]:
    """Words such that no notice has ``threshold`` of its shingles without one of them, long words first."""
    anchors: set[str] = set()
    for _, text in notices:
        words = plain_words(text)
        runs = [set(words[i:i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)]
        while sum(not run & anchors for run in runs) >= threshold * len(runs):
            open_runs = [run for run in runs if not run & anchors]
            anchors.add(max(set().union(*open_runs), key=lambda w: (len(w) > 6, sum(w in r for r in open_runs), len(w), w)))
    return sorted(anchors)


def run_hashes(words: Column) -> Column:
    """Hashes of the runs of five words in an array of words, in order."""
    starts = F.sequence(F.lit(1), F.size(words) - (SHINGLE - 1))
    runs = F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, SHINGLE), " ")))
    return F.when(F.size(words) >= SHINGLE, runs).otherwise(F.array().cast("array<bigint>"))


def shingle_hashes(words: Column) -> Column:
    """Distinct hashes of the runs of five words in an array of words."""
    return F.array_distinct(run_hashes(words))


def share_around_number(words: Column, place: Column) -> Column:
    """Share of a notice's ``runs`` that ``words`` has where they belong, seen from its number at ``place``.

    Words may be added or missing up to a fifth of the notice. Runs farther away
    are part of another notice.
    """
    slack = 2 * F.greatest(F.floor(F.col("width") / 10), F.lit(1)).cast("int")

    def kept(text: Column) -> Column:
        def belongs(run: Column, i: Column) -> Column:
            return F.exists(F.sequence(-slack, slack), lambda d: F.get(text["runs"], text["place"] - F.col("first") + i + d) == run)

        return F.size(F.filter("runs", belongs)) / F.size("runs")

    # An array of one element, so that the hashes are made once and not for every run.
    return F.get(F.transform(F.array(F.struct(run_hashes(words).alias("runs"), place.alias("place"))), kept), F.lit(0))


def signature(shingles: Column) -> Column:
    """The bands of a set of shingles: for each, its number and the least hash."""
    def least(band: int) -> Column:
        return F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, F.lit(band))))

    return F.array(*(F.struct(F.lit(b).alias("band"), least(b).alias("least")) for b in range(BANDS)))


def windows_around(anchors: str, width: int) -> Column:
    """Windows of ``width`` words that hold one of the positions in ``anchors``, a tenth of a window apart."""
    stride = max(1, width // 10)

    def starts(at: Column) -> Column:
        first = F.greatest(F.ceil((at - (width - 1)) / stride).cast("int") - 1, F.lit(0)) * stride
        return F.sequence(first, at, F.lit(stride))

    return F.transform(F.array_distinct(F.flatten(F.transform(anchors, starts))),
                       lambda i: F.struct(i.alias("start"), F.lit(width).alias("width"), F.lit(stride).alias("stride")))


def windows_of_blocks(texts: DataFrame, anchors: list[str], widths: list[int]) -> DataFrame:
    """The windows of every text in ``_words`` that hold an anchor word, each with the words around it.

    A text is first cut into blocks that overlap by the longest window, so that
    no row holds more than the windows of one block. Columns: ``_id``,
    ``_text_hash``, ``width``, ``_from`` (place of the first word of ``_around``),
    ``_window`` and ``_around``.
    """
    stride = max(1, widths[-1] // 10)
    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - 1, F.lit(0)), F.lit(BLOCK))

    def block(start: Column) -> Column:
        first = F.greatest(start - stride, F.lit(0))
        return F.struct(start.alias("start"), first.alias("first"),
                        F.slice("_words", first + 1, F.lit(BLOCK + widths[-1] + 3 * stride)).alias("words"))

    blocks = texts.select("_id", "_text_hash", F.explode(F.transform(starts, block)).alias("_b")).select("_id", "_text_hash", "_b.*")
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i).isin(anchors))
    anchored = blocks.withColumn("_at", F.transform(places, lambda i: i + F.col("first"))).filter(F.size("_at") > 0)
    own = F.filter(F.concat(*(windows_around("_at", width) for width in widths)),
                   lambda w: (w["start"] >= F.col("start")) & (w["start"] < F.col("start") + BLOCK))

    def cut(w: Column) -> Column:
        before = F.greatest(w["start"] - w["stride"], F.lit(0))
        return F.struct(w["width"].alias("width"), before.alias("_from"),
                        F.slice("words", w["start"] - F.col("first") + 1, w["width"]).alias("_window"),
                        F.slice("words", before - F.col("first") + 1, w["width"] + 2 * w["stride"]).alias("_around"))

    return anchored.select("_id", "_text_hash", F.explode(F.transform(own, cut)).alias("_w")).select("_id", "_text_hash", "_w.*")


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """A row for each band of each notice.

    Columns: ``license``, ``notice`` (its place in the list), ``width`` in words,
    ``runs`` and ``wanted`` (its shingles, in order and distinct), ``first``,
    ``number`` and ``beside`` (see ``number_in_place``), ``band`` and ``least``.
    """
    rows = [(name, i, words, *number_in_place(words)) for i, (name, words) in enumerate((n, plain_words(t)) for n, t in notices)]
    table = spark.createDataFrame(rows, "license string, notice int, words array<string>, first int, number array<string>, "
                                        "beside array<struct<distance int, word string>>")
    table = table.withColumn("runs", run_hashes(F.col("words"))).withColumn("wanted", F.array_distinct("runs")).withColumn("width", F.size("words"))
    about = ["license", "notice", "width", "runs", "wanted", "first", "number", "beside"]
    return table.select(*about, F.explode(signature(F.col("wanted"))).alias("_b")).select(*about, "_b.*")


def closest_licenses(matches: DataFrame) -> DataFrame:
    """``matches`` without those whose number in the text (``_place``) belongs to a closer notice of another license."""
    match = F.struct("_share", F.size("wanted").alias("_runs"), "license", "notice")
    places = matches.groupBy("_id", "_text_hash", "_place").agg(F.collect_set(match).alias("_all"))
    closest = F.filter("_all", lambda m: F.col("_place").isNull() | (m["license"] == F.array_max("_all")["license"]))
    return places.select("_id", "_text_hash", F.explode(closest).alias("_m")).select("_id", "_text_hash", "_m.*")


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, threshold: float = 0.8) -> DataFrame:
    """Find license notices in every whole ``text``, one row per row of ``docs``.

    Returns ``doc_id``, ``licenses`` (names found, sorted), ``n_notices`` (the
    notices found) and ``containment`` (the largest share of a notice's
    five-word runs; null if none reaches ``threshold``). A notice with a number,
    such as its license's version, is found only with that number. Case and
    punctuation do not matter. Null and empty texts have no notice. A notice
    needs five words.
    """
    notices = [n for n in notices if len(plain_words(n[1])) >= SHINGLE]
    anchors = anchor_words(notices, threshold)
    widths = sorted({len(plain_words(text)) for _, text in notices})
    lowered = docs.select(*row_key(), F.lower("text").alias("_text"))
    hinted = F.lit(False)
    for word in anchors:
        hinted = hinted | F.contains("_text", F.lit(word))
    spelled = F.regexp_replace("_text", SHORT_VERSION, "version ")
    words = lowered.filter(hinted).withColumn("_words", F.regexp_extract_all(spelled, F.lit("[a-z0-9]+"), F.lit(0)))
    sliced = windows_of_blocks(words, anchors, widths)
    banded = sliced.filter(F.size("_window") >= SHINGLE).select(
        "_id", "_text_hash", "width", "_from", "_around", F.explode(signature(shingle_hashes(F.col("_window")))).alias("_b"))
    # The notices are a list held in memory, a few rows each, so every task can have them all.
    met = banded.select("_id", "_text_hash", "width", "_from", "_around", "_b.*").join(
        F.broadcast(notice_table(docs.sparkSession, notices)), ["width", "band", "least"])
    share = F.size(F.array_intersect(shingle_hashes(F.col("_around")), "wanted")) / F.size("wanted")
    verified = met.withColumn("_share", share).filter(F.col("_share") >= threshold)
    placed_number = verified.withColumn("_at", number_position(F.col("_around")))
    own_share = F.when(F.size("number") == 0, F.col("_share")).otherwise(share_around_number(F.col("_around"), F.col("_at")))
    numbered = placed_number.withColumn("_share", own_share).filter(F.col("_share") >= threshold).withColumn(
        "_place", F.when(F.size("number") > 0, F.col("_from") + F.col("_at")))
    found = store(closest_licenses(numbered).groupBy("_id", "_text_hash").agg(
        F.sort_array(F.collect_set("license")).alias("_licenses"), F.count_distinct("notice").alias("_n"),
        F.max("_share").alias("_share")), "licenses").withColumnsRenamed({"_id": "_found_id", "_text_hash": "_found_hash"})
    same = F.col("_id").eqNullSafe(F.col("_found_id")) & (F.col("_text_hash") == F.col("_found_hash"))
    return docs.select(*row_key()).join(found, same, "left").select(
        F.col("_id").alias("doc_id"), F.coalesce("_licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_notices"), F.col("_share").alias("containment"))

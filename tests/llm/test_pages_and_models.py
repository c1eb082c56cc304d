"""Web archives, boilerplate lines, license notices, personal data and language identification."""

from __future__ import annotations

import gzip
import hashlib
import os
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import jobs, language_id, license_scan, line_dedup, personal_data, warc
from shoplens.llm.bilstm_crf import Tagger, encode
from shoplens.llm.storage import shared_folder

PAGES = "page_id long, url string, html string, _host string, _payload string"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], PAGES)


def brute_archive(rows):
    holder = {}
    for page_id, _, html in rows:
        if len((html or "").encode()) >= 1000:
            holder[html] = max([page_id, *([holder[html]] if html in holder else [])])
    out = []
    for page_id, _, html in rows:
        data, refers = (html or "").encode(), holder.get(html)
        revisit = refers is not None and refers != page_id
        out.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", refers if revisit else None))
    return sorted(out, key=str)


def test_archives_give_back_every_page(spark):
    big = "é\r\nWARC/1.1\r\n\r\n" * 200_000
    rows = [(1, "http://a/b c\r\nX: y", big), (2, None, big), (3, "http://a", None), (4, "http://a", ""), (5, "u", "x" * 1000),
            (6, "u", "x" * 1000), (7, "u", "x" * 999), (8, "u", "x" * 999)]
    found = warc.archive_round_trip(pages(spark, rows))
    assert sorted(map(tuple, found.collect()), key=str) == brute_archive(rows)
    chunks = warc.read_archives(warc.write_archives(warc.mark_revisits(pages(spark, rows)), shared_folder(spark, "test")))
    parts = {r["chunk"]: r["data"] for r in chunks.filter("record_id = '2'").collect()}
    assert len(parts) > 1 and b"".join(parts[i] for i in sorted(parts)) == big.encode()
    assert warc.archive_round_trip(pages(spark, [])).count() == 0


def test_archives_are_valid_gzip_members(tmp_path):
    with open(tmp_path / "one.warc.gz", "wb") as out:
        warc.write_record(out, 1, "http://a", "<p>one</p>", None, "2024-01-01T00:00:00Z")
        warc.write_record(out, 2, "http://a", "<p>one</p>", 1, "2024-01-01T00:00:00Z")
    text = gzip.decompress((tmp_path / "one.warc.gz").read_bytes()).decode()
    first, second = [r for r in text.split("WARC/1.1\r\n") if r]
    assert first.endswith("<p>one</p>\r\n\r\n") and "WARC-Refers-To: <urn:page:1>" in second and "<p>" not in second


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archives_of_stored_pages(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html").collect()]
    rows = [r for r in rows if r[0] is not None]
    table = spark.read.parquet(f"{folder}/pages.parquet").filter("page_id IS NOT NULL")
    assert sorted(map(tuple, warc.archive_round_trip(table).collect()), key=str) == brute_archive(rows)


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(i, "https://www.A.org/x", f"<html><script>x</script><p>Menu  one</p><div>text {i}</div><!-- <p>no</p> -->") for i in range(4)]
    rows += [(10 + i, "http://b.org", f"<p>Menu one</p>{i}<br>" if i == 0 else f"<p>{i}</p>") for i in range(9)]
    rows += [(30, None, "<p>alone</p>"), (31, "http://c.org", None), (32, "no url", "")]
    found = {r["page_id"]: r for r in line_dedup.drop_boilerplate(pages(spark, rows)).collect()}
    assert found[0]["text"] == "text 0" and found[0]["n_lines"] == 2 and found[0]["n_dropped"] == 1 and found[0]["host"] == "a.org"
    assert found[10]["text"] == "Menu one\n0"
    assert found[30]["text"] == "alone" and found[31]["n_lines"] == 0 and found[31]["text"] == ""
    assert line_dedup.drop_boilerplate(pages(spark, [])).count() == 0


def test_visible_lines_match_brute_force(spark):
    # Malformed pages made up for this test.
    pieces = ["<script", "<SCRIPT>", "</script >", "<style>", "</style>", "<!--", "-->", "<!-->", "<p>", "<p", "<br/>", "<b>", "<", ">",
              "one", " two ", "é\U0001f600", "\n", "<scripts>", "<template>", "</template>"]
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(pieces, rng.integers(1, 25))) for _ in range(3000)]

    def brute(text):
        shown, at = "", 0
        while start := re.compile(r"(?i)<!--|<(script|style|noscript|template)\b").search(text, at):
            if start[1]:
                end = re.compile(rf"(?i)</{start[1]}\s*>").search(text, start.end())
            else:
                end = re.compile("-?>").match(text, start.end()) or re.compile("-->").search(text, start.end())
            shown += text[at:start.start()] + " "
            at = end.end() if end else len(text)
        text = re.sub(line_dedup.BREAKS, "\n", shown + text[at:])
        return [x for x in (re.sub(r"\s+", " ", line).strip() for line in re.sub(line_dedup.TAGS, "", text).split("\n")) if x]

    table = spark.createDataFrame(list(enumerate(texts)), "page_id long, html string")
    found = {r["page_id"]: r["lines"] for r in table.select("page_id", line_dedup.visible_lines().alias("lines")).collect()}
    assert [(t, found[i]) for i, t in enumerate(texts) if found[i] != brute(t)] == []


@pytest.mark.parametrize("piece", ["<script ", "<!--", "<style>", "<", "<p ", "</script "])
def test_malformed_pages_take_linear_time(spark, piece):
    # A search for each missing end would take hours on a page of this length.
    table = spark.range(1).select(F.repeat(F.lit(piece), F.lit(500_000)).alias("html"))
    assert table.select(F.size(line_dedup.visible_lines())).first()[0] <= 1


def test_boilerplate_counts_match_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = spark.read.parquet(f"{folder}/pages.parquet")
    lines = table.select("page_id", line_dedup.host_of().alias("host"), line_dedup.visible_lines().alias("lines")).toPandas()
    with duckdb.connect() as db:
        db.register("pages", lines)
        expected = db.execute(line_dedup.BOILERPLATE_SQL).fetchall()
    found = line_dedup.drop_boilerplate(table).select("page_id", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_license_notices_are_found_in_any_place(spark):
    mit = dict(license_scan.NOTICES[2:3])["MIT"]
    edited = mit.replace("software", "program", 1)
    filler = "some words of no interest " * 40
    rows = [(1, "Released under the MIT License."), (2, f"{filler}{edited.upper()} {filler}"), (3, f"{filler} license {filler}"),
            (4, None), (5, ""), (6, f"{filler}licensed under CC BY-NC 4.0, and licensed\nunder the apache license version 2 0"),
            (7, "license " * 3000), (6, "again")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, licenses string")
    found = sorted((r["doc_id"], r["licenses"], r["n_notices"]) for r in license_scan.scan_licenses(docs).collect())
    assert found == [(1, ["MIT"], 1), (2, ["MIT"], 1), (3, [], 0), (4, [], 0), (5, [], 0), (6, [], 0),
                     (6, ["Apache-2.0", "CC-BY-NC-4.0"], 2), (7, [], 0)]
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_windows_of_long_texts_match_brute_force(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(["license", "a", "b", "c"], n, p=[0.01, 0.33, 0.33, 0.33])) for n in (1, 4, 30, 511, 512, 513, 700, 3000)]
    widths = [7, 40, 170]

    def brute(words):
        found = set()
        for width in widths:
            stride = max(1, width // 10)
            for start in range(0, len(words), stride):
                if "license" in words[start:start + width + stride]:
                    before = max(0, start - stride)
                    found.add((width, before, tuple(words[start:start + width]), tuple(words[before:before + width + 2 * stride])))
        return found

    table = spark.createDataFrame([(i, i, t.split()) for i, t in enumerate(texts)], "_id long, _text_hash long, _words array<string>")
    rows = license_scan.windows_of_blocks(table, ["license"], widths).collect()
    for i, text in enumerate(texts):
        found = {(r["width"], r["_from"], tuple(r["_window"]), tuple(r["_around"])) for r in rows if r["_id"] == i}
        plain = brute(text.split())
        must = {w for w in plain if "license" in w[2]}
        assert must <= found <= plain, i


def test_versions_of_a_license_are_told_apart(spark):
    long = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} General Public License "
            "as published by the Free Software Foundation; {} of the License, or (at your option) any later version. 3 files follow.")
    cases = [
        ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        ("This work is licensed under the GNU General Public License v3.", ["GPL-3.0"]),
        ("This work is licensed under the GNU General Public License, version 7.", []),
        ("This library is licensed under the GNU Lesser General Public License, version 2.1.", ["LGPL-2.1"]),
        ("This library is licensed under the GNU Lesser General Public License, version 3.", ["LGPL-3.0"]),
        (long.format("program", "", "either version 2"), ["GPL-2.0"]), (long.format("program", "", "version 3"), ["GPL-3.0"]),
        (long.format("program", "", "either version 1"), []), (long.format("program", "Affero", "either version 3"), ["AGPL-3.0"]),
        (long.format("library", "Lesser", "either version 2.1"), ["LGPL-2.1"]),
        (long.format("program", "Lesser", "either version 3"), ["LGPL-3.0"]),
        (long.format("library", "Library", "either version 2"), ["LGPL-2.0"]),
        (long.format("program", "", "either version 2") + " " + long.format("library", "Lesser", "either version 3"), ["GPL-2.0", "LGPL-3.0"]),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {r["doc_id"]: r["licenses"] for r in license_scan.scan_licenses(docs).collect()}
    assert [(text, found[i]) for i, (text, _) in enumerate(cases)] == cases


def test_every_stored_license_line_is_found(spark):
    docs = jobs.read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "documents")
    plain = F.regexp_replace(F.lower("text"), "[^a-z0-9]+", " ")
    expected = {r["doc_id"] for r in docs.filter(plain.contains("released under the mit license")).select("doc_id").collect()}
    found = license_scan.scan_licenses(docs).filter(F.array_contains("licenses", "MIT"))
    assert expected and {r["doc_id"] for r in found.collect()} == expected


# The addresses and numbers below are made up for these tests.
PERSONAL = [
    "", "a@b", "a@b.c", "x a@b@c.de y", "a@b.c_d@e.f", "..@-.-", "@a.b", "a.b%c@d-e.f.g@h.i", "1.2.3.4.5.6.7.8.9", "1.2.3.256 300.1.1.1",
    "4111 1111 1111 1111", "4111-1111 1111-1111-", "4111 1111 1111 1112", "+1 (348) 555-6390 +44+49 30 1234567", "+1 2", "+1(((((((",
    "é +1 (348) 555-6390 a@b.cd 10.0.0.1 4111111111111111", "0" * 5000, "a@" * 2000, "1." * 3000, "é@ü.de x@y..z@w.v",
]


def brute_spans(text):
    patterns = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]
    out = []
    for kind, pattern in patterns:
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            fits = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                    "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}
            if fits[kind]:
                out.append((kind, *m.span()))
    return out


def test_usual_notations_match_plain_patterns(spark):
    rng = np.random.default_rng(8)
    texts = PERSONAL + ["".join(rng.choice(list("a1.@+- (%_é"), 40)) for _ in range(3000)]
    for text in texts:
        assert personal_data.pattern_spans(text) == brute_spans(text), text
    docs = spark.createDataFrame([(1, None), (2, ""), (3, PERSONAL[16]), (3, PERSONAL[16])], "doc_id long, text string")
    found = personal_data.find_personal_data(docs, None).orderBy("doc_id").collect()
    assert [r["n_email"] for r in found] == [0, 0, 1, 1] and found[0]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert personal_data.train(docs.limit(0)) is None and personal_data.find_personal_data(docs.limit(0), None).count() == 0


def test_long_numbers_are_no_addresses():
    zeros = "0" * 5000
    assert personal_data.pattern_spans(f"{zeros}1.2.3.4") == [("ip", 0, 5007)]
    assert personal_data.pattern_spans(f"{zeros}999.2.3.4 1.2.3.{'7' * 5000}") == []


def test_many_spans_of_one_text_are_reconciled():
    class Digits:
        """Tags every digit as part of a phone number."""

        def decode(self, x):
            return 8 * np.isin(x, encode(["0123456789"], 10)[0])

    # Made-up contact data.
    text = "a@b.cd 50555519 " * 20_000
    base = personal_data.pattern_spans(text)
    added, = personal_data.added_spans(Digits(), [text], [base])
    assert len(base) == 20_000 and sorted(added) == [("phone", 16 * i + 7, 16 * i + 15) for i in range(20_000)]


def test_tagger_gradient_is_exact():
    tagger, rng = Tagger(3, width=4), np.random.default_rng(0)
    tagger.w = {k: v.astype(np.float64) for k, v in tagger.w.items()}
    x, tags = rng.integers(30, 60, (5, 7)), rng.integers(0, 3, (5, 7))
    _, grad = tagger.loss_and_gradient(x, tags)
    for name, w in tagger.w.items():
        at = tuple(np.argwhere(np.abs(grad[name]) == np.abs(grad[name]).max())[0])
        w[at] += 1e-3
        up = tagger.loss_and_gradient(x, tags)[0]
        w[at] -= 2e-3
        down = tagger.loss_and_gradient(x, tags)[0]
        w[at] += 1e-3
        assert abs((up - down) / 2e-3 - grad[name][at]) < 1e-3


def test_tagger_adds_other_notations_and_keeps_plain_text_clean(spark):
    docs = jobs.read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "documents")
    tagger = personal_data.train(docs)
    # Made-up contact data in notations that the patterns do not cover.
    texts = ["the onre anat mtkoi.71 (at) mail9.example.com that, the with", "erst heshti (505) 555-1941 this onatan of the"]
    added = personal_data.added_spans(tagger, texts, [personal_data.pattern_spans(t) for t in texts])
    assert [s[0][0] for s in added] == ["email", "phone"]
    found = personal_data.find_personal_data(docs, tagger).filter("spans <> ''")
    base = docs.filter(F.col("text").rlike("[0-9]")).count()
    assert 0 < found.count() <= base


def test_tagger_learns_from_data_that_stands_together(spark):
    # The contact lines are made up for this test.
    texts = [f"write to ann{i}@mail.example.com or call +1 (348) 555-{1000 + i} about this" for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + texts[:1] * 50)], "doc_id long, text string")
    windows = personal_data.labelled_windows([(t, personal_data.pattern_spans(t)) for t in texts])
    kinds = [{personal_data.KINDS[(tag - 1) // 2] for tag in tags if tag} for _, tags in windows]
    assert {"email", "phone"} in kinds and all(kinds)
    tagger = personal_data.train(docs)
    text = "write to bob (at) mail.example.com or call +1 (348) 555-1234 about this"
    assert [s[0] for s in personal_data.added_spans(tagger, [text], [personal_data.pattern_spans(text)])[0]] == ["email"]


def test_passages_are_drawn_from_the_whole_text():
    # Made-up addresses and numbers.
    text = " and ".join([f"a{i}@b.example.com" + " word" * 40 for i in range(20)] + ["10.0.0.1" + " word" * 40, "+1 (348) 555-1234"])
    kinds = [s[0] for p in personal_data.passages(text) for s in personal_data.pattern_spans(p)]
    assert kinds == ["email"] * 4 + ["ip", "phone"]


class KnowsOneAddress:
    """Stands in for a trained tagger: tags one address where a window shows all of it, or the part that it shows."""

    def __init__(self, address):
        self.codes = encode([address], len(address))[0]

    def decode(self, x):
        tags, n = np.zeros_like(x), len(self.codes)
        for row, out in zip(x, tags):
            for start in range(8 - n, len(row) - 8):
                a, b = max(0, start), min(len(row), start + n)
                if (row[a:b] == self.codes[a - start:b - start]).all():
                    out[a:b] = 2
                    if start >= 0:
                        out[start] = 1
        return tags


@pytest.mark.parametrize("address", ["jane (at) example-company.com", "jane.of.the.long.family.name (at) mail.example-company.com"])
def test_addresses_are_seen_at_every_distance_from_numbers(address):
    # The addresses are made up for this test.
    for before in range(1, 200):
        text = "words " * 20 + "7" + ("_ words" * 30)[:before] + " " + address + " words" * 30
        at = text.index(address)
        assert personal_data.added_spans(KnowsOneAddress(address), [text], [[]]) == [[("email", at, at + len(address))]], before


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_language_accuracy_on_held_out_rows(spark, scale):
    docs = jobs.read(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale), "documents")
    model = language_id.train(language_id.learnable(docs))
    found = language_id.identify(docs, model).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out AND lang IS NOT NULL")
    right, n, rejected = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.avg(F.col("rejected").cast("int"))).first()
    assert n > 1000 and right > 0.97 and rejected < 0.01


@pytest.mark.parametrize("unlearned", ["de", "en", "es", "fr"])
def test_texts_in_an_unlearned_language_are_rejected(spark, unlearned):
    docs = jobs.read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "documents").filter("lang IS NOT NULL")
    model = language_id.train(language_id.learnable(docs).filter(F.col("lang") != unlearned))
    judged = language_id.identify(docs, model).join(docs.select("doc_id", "lang"), "doc_id")
    share = {r["foreign"]: r["share"] for r in judged.groupBy((F.col("lang") == unlearned).alias("foreign"))
             .agg(F.avg(F.col("rejected").cast("int")).alias("share")).collect()}
    # A few texts are labelled with a learned language but written in the unlearned one.
    assert share[True] > 0.9 and share[False] < 0.01


def test_language_of_odd_rows(spark):
    rows = [(i, "the and of with that this " * 5, "en") for i in range(40)] + [(50 + i, "der die das und nicht ein " * 5, "de") for i in range(40)]
    docs = spark.createDataFrame([*rows, (90, None, "en"), (91, "12 34 !", "de"), (92, "", None), (None, "the and", None),
                                  (93, "und nicht " * 60_000, None)], "doc_id long, text string, lang string")
    model = language_id.train(language_id.learnable(docs))
    found = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (90, 91, 92))
    assert found[None]["lang_pred"] == "en" and found[93]["lang_pred"] == "de" and found[None]["held_out"] is False
    assert language_id.keep_identified(docs, model).columns == docs.columns
    empty = language_id.train(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.identify(docs, empty).collect()} == {"und"}

"""Exact and near duplicates, packing, token counts and contamination against brute force on small rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import unicodedata
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from shoplens.llm import decontamination, exact_dedup, jobs, ngram_join, packing, token_counts
from shoplens.llm.tokenization import load

VOCABULARIES = ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")
DOCS = "doc_id long, text string, lang string, _id string, _text_hash string, _row string"


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, rows):
    """Documents with extra columns that carry the names an operator uses inside."""
    return spark.createDataFrame([(i, t, None, "x", "y", "z") for i, t in rows], DOCS)


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(words))


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "a b"), (4, "a b"), (None, "ab"), (5, "a  b"), (6, "é a\x0b"), (6, "other"),
       (7, "x " * 50_000), (8, "x " * 50_000)]


def brute_duplicates(rows):
    groups = defaultdict(list)
    for n, (doc_id, text) in enumerate(rows):
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, n, doc_id))
    out = []
    for body, members in groups.items():
        best = min(members)
        for m in members:
            out.append((m[4], best[4], len(members), m is best, hashlib.sha256(body.encode()).hexdigest()))
    return sorted(out, key=str)


def test_exact_duplicates_match_brute_force(spark):
    found = exact_dedup.find_duplicates(documents(spark, ODD))
    assert sorted(map(tuple, found.collect()), key=str) == brute_duplicates(ODD)
    assert exact_dedup.find_duplicates(documents(spark, [])).count() == 0


def test_dropping_duplicates_keeps_columns_and_one_row_per_text(spark):
    docs = documents(spark, ODD)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [re.sub(r"[ \t\n\v\f\r]", "", r["text"] or "") for r in kept.collect()]
    assert sorted(texts) == sorted({re.sub(r"[ \t\n\v\f\r]", "", t or "") for _, t in ODD})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exact_duplicates_match_sql(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
        expected = db.execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()
    found = jobs.find_duplicates(spark, folder).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def ngrams(text):
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [1000, 3])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_CLASSES", block)
    rng, rows = random.Random(4), []
    for family in range(12):
        base = sentence(rng, 150).split()
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 9])):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    rows += [(100, None), (101, ""), (102, "one two"), (103, "One, two!"), (104, "x " * 60_000), (None, rows[0][1])]
    sets = [ngrams(t) for _, t in rows]
    links = {(i, j) for i in range(len(rows)) for j in range(len(rows))
             if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    group = list(range(len(rows)))
    for _ in rows:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    found = {r["doc_id"]: r for r in ngram_join.link_near_duplicates(documents(spark, rows)).collect()}
    for i, (doc_id, _) in enumerate(rows):
        assert found[doc_id]["n_links"] == sum(a == i for a, _ in links)
        assert found[doc_id]["class_id"] == rows[group[i]][0]
    docs = documents(spark, rows)
    kept = ngram_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({rows[g][0] for g in group})
    assert ngram_join.link_near_duplicates(documents(spark, [])).count() == 0


def test_texts_without_words_are_like_no_other(spark):
    docs = documents(spark, [(1, None), (2, None), (2, None), (3, "!"), (4, "!"), (None, None)])
    found = sorted(map(tuple, ngram_join.link_near_duplicates(docs).select("doc_id", "class_id", "n_links").collect()), key=str)
    assert found == [(1, 1, 0), (2, 2, 1), (2, 2, 1), (3, 3, 0), (4, 4, 0), (None, None, 0)]
    assert ngram_join.keep_one_per_group(docs).count() == 5


def test_connected_groups_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100 + i, 100) for i in range(1, 30)]
    found = ngram_join.connected_groups(spark.createDataFrame([(min(p), max(p)) for p in links], "a long, b long"))
    assert dict(map(tuple, found.collect())) == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}
    assert found.count() == 71


def test_bands_reach_the_recall_with_the_longest_rows():
    bands, rows = ngram_join.choose_bands(0.8, 0.998)
    assert bands * rows <= 128 and 1 - (1 - 0.8**rows)**bands >= 0.998
    with pytest.raises(ValueError):
        ngram_join.choose_bands(0.01, 0.999, 8)


def place_singly(histogram, capacity):
    """Best-fit decreasing, a piece at a time: the room left in every sequence."""
    room = []
    for length in sorted(histogram, reverse=True):
        for _ in range(histogram[length]):
            open_ = [(r, i) for i, r in enumerate(room) if r >= length]
            if open_:
                room[min(open_)[1]] -= length
            else:
                room.append(capacity - length)
    return sorted(room)


def test_plan_equals_best_fit_decreasing():
    rng = random.Random(1)
    for _ in range(200):
        capacity = rng.choice([5, 16, 37])
        histogram = {rng.randint(1, capacity): rng.randint(0, 12) for _ in range(rng.randint(0, 8))}
        sequences = defaultdict(list)
        for step in packing.plan_packing(histogram, capacity).itertuples():
            for i in range(step.count):
                sequences[step.sequence + i].append((step.offset, step.length))
        for pieces in sequences.values():
            pieces.sort()
            assert [o for o, _ in pieces] == [0, *np.cumsum([n for _, n in pieces])[:-1]]
        assert sorted(capacity - sum(n for _, n in p) for p in sequences.values()) == place_singly(histogram, capacity)


def test_packed_pieces_are_whole_and_gapless(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, rng.choice([1, 5, 40, 90]))) for i in range(60)] + ODD
    path = tokenizer_path(VOCABULARIES[0])
    packed = packing.pack(packing.token_pieces(documents(spark, rows), path, capacity=128), capacity=128).collect()
    expected = []
    for doc_id, text in rows:
        ids = load(path).inner.encode(text or "", add_special_tokens=False).ids + [1]
        for n, s in enumerate(range(0, len(ids), 128)):
            part = ids[s:s + 128]
            expected.append((doc_id, n, s, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert sorted((tuple(r)[:5] for r in packed), key=str) == sorted(expected, key=str)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [0, *np.cumsum([n for _, n in pieces])[:-1]] and sum(n for _, n in pieces) <= 128
    assert packing.pack(packing.token_pieces(documents(spark, []), path)).count() == 0


def whole_count(tokenizer, text: str) -> int:
    """The library's own count of a whole text."""
    ids = tokenizer.inner.encode(text, add_special_tokens=False).ids if hasattr(tokenizer.inner, "encode_batch") else tokenizer.inner.encode(text)
    return len(ids)


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_chunked_counts_equal_whole_counts(spark, vocabulary):
    rng, tokenizer = random.Random(3), load(tokenizer_path(vocabulary))
    odd = ["é é ́x\n\t don't  <|endoftext|>a<|endof text|> ½² 漢字 ΑΣ", "x" * 3000, "  \n\n  ", "'s'll'", "someWords, RUN.Together.andON, aB"]
    for _ in range(40):
        text = rng.choice(["", " "]).join([sentence(rng, 300), rng.choice(odd) * rng.choice([1, 20]), sentence(rng, 200)])
        whole = whole_count(tokenizer, text)
        assert token_counts.count_long(tokenizer, text, rng.choice([60, 400, 1500]), rng.choice([8, 50, 150])) == whole
        assert len(tokenizer.ids(text)) == whole
    rows = ODD + [(9, sentence(rng, 4000))]
    found = token_counts.count_tokens(documents(spark, rows), tokenizer_path(vocabulary), 100, 5000, 200).collect()
    expected = [(i, len((t or "").encode()), whole_count(tokenizer, t or "")) for i, t in rows]
    assert sorted(map(tuple, found), key=str) == sorted(((*e, e[2] > 100) for e in expected), key=str)


def brute_contamination(rows, items):
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    out = []
    for doc_id, text in rows:
        words, hit, names = split(text), set(), set()
        for item_id, item in items:
            w = split(item)
            for s in range(max(1, len(w) - 9)) if w else ():
                window = w[s:s + 10]
                for i in range(len(words) - len(window) + 1):
                    if words[i:i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        names.add(str(item_id))
        out.append((doc_id, len(words), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def test_contamination_matches_brute_force(spark):
    rng = random.Random(6)
    items = [(i, sentence(rng, n)) for i, n in enumerate([3, 10, 11, 30, 60])] + [(20, None), (21, "!"), (3, "the the the"), (22, "ÉTÉ Été")]
    rows = [(i, sentence(rng, 40)) for i in range(10)]
    for n, (_, item) in enumerate(items):
        words = (item or "").split()
        cut = " ".join(words[rng.randint(0, 3):][:rng.randint(9, 40)])
        rows.append((50 + n, f"{sentence(rng, 20)} {cut.upper()}, {sentence(rng, 5)} {item or ''} {item or ''}"))
    rows += [(90, "the the the the the"), (91, None), (91, ""), (92, items[3][1]), (92, items[3][1]), (None, items[0][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_contamination(documents(spark, rows), table)
    assert sorted((tuple(r)[:6] for r in found.collect()), key=str) == brute_contamination(rows, items)
    kept = decontamination.drop_contaminated(documents(spark, rows), table)
    clean = [r[0] for r in brute_contamination(rows, items) if not r[5]]
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted(clean, key=str)
    nothing = decontamination.find_contamination(documents(spark, rows), table.limit(0)).collect()
    assert len(nothing) == len(rows) and not any(r["contaminated"] for r in nothing)
    assert decontamination.find_contamination(documents(spark, []), table).count() == 0


def test_near_occurrences_are_reported_apart(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    near = item.replace("gamma", "a gamma")
    found = decontamination.find_contamination(
        documents(spark, [(1, f"x {near} y"), (2, f"x {item} y")]), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {r["doc_id"]: (r["n_hit"], r["n_near"]) for r in found.collect()} == {1: (0, 1), 2: (10, 0)}


@pytest.mark.parametrize("vocabulary", VOCABULARIES[:2])
def test_ids_before_signs_equal_the_tokenizer_for_every_letter(vocabulary):
    tokenizer = load(tokenizer_path(vocabulary))
    letters = [c for c in map(chr, range(0x110000)) if c.isalnum() or unicodedata.category(c)[0] == "M"]
    for sign in ",.":
        texts = [f"KADIKÖY{c}{sign} x" for c in letters]
        expected = tokenizer.inner.encode_batch_fast(texts, add_special_tokens=False)
        assert [c for c, t, e in zip(letters, texts, expected) if tokenizer.ids(t).tolist() != e.ids] == []

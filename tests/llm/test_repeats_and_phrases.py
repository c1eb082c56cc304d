"""Repeated passages, resampling and collocations against brute force on small rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.llm import collocations, repeated_text, resampling
from shoplens.llm.suffix_sort import suffixes_in_order

DOCS = "doc_id long, text string, lang string, key string, _id string, score string, rank string, n string"


def documents(spark, rows):
    """Documents with extra columns that carry the names an operator uses inside."""
    return spark.createDataFrame([(*r, "en")[:3] + ("x",) * 5 for r in rows], DOCS)


def prose(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words))


@pytest.mark.parametrize("room", [4, 10_000])
def test_suffixes_come_in_order_with_shared_lengths(tmp_path, room):
    rng = random.Random(room)
    for _ in range(60):
        strings = [bytes(rng.choices(b"abc"[:rng.randint(1, 3)], k=rng.randint(1, 20))) for _ in range(rng.randint(1, 9))]
        whole = b"".join(s + b"\0" for s in strings + strings[:2])
        depth = rng.choice([3, 6, 50])
        found = [s for b in suffixes_in_order(np.frombuffer(whole, np.uint8), depth, str(tmp_path), room) for s in b.tolist()]
        assert sorted(at for at, _ in found) == [i for i, c in enumerate(whole) if c]
        read = [whole[at:whole.index(b"\0", at)][:depth] for at, _ in found]
        assert read == sorted(read, reverse=True)
        for (a, b), (_, shared) in zip(zip(read, read[1:]), found[1:]):
            assert shared == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    assert not list(tmp_path.iterdir())


def brute_repeats(rows, length):
    first = {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            key = data[i:i + length]
            first[key] = min(first.get(key, math.inf), math.inf if doc_id is None else doc_id)
    out = []
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        hit = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < (math.inf if doc_id is None else doc_id):
                hit[i:i + length] = True
        kept = bytes(b for b, h in zip(data, hit) if not h)
        out.append((doc_id, len(data), int(hit.sum()), int((np.diff(hit.astype(int)) == -1).sum()),
                    hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("most", [3, 2000])
def test_repeated_passages_match_brute_force(spark, most):
    rng = random.Random(most)
    shared = [prose(rng, 30), prose(rng, 12) + "é" * 40, "ab" * 70, " " * 160]
    rows = [(i, prose(rng, 20) + rng.choice(shared)[rng.randint(0, 9):] + prose(rng, rng.randint(0, 9)) + rng.choice(shared))
            for i in rng.sample(range(100), 40)]
    rows += [(200, rows[3][1]), (201, rows[3][1]), (201, rows[3][1]), (-5, rows[4][1]), (None, rows[5][1]), (None, None),
             (300, None), (301, ""), (302, "short"), (303, prose(rng, 30_000)), (303, shared[0]), (304, "z" * 5000), (305, "z" * 77)]
    found = repeated_text.remove_repeats(documents(spark, rows), most=most, shards=5, room=500)
    assert sorted((tuple(r)[:5] for r in found.collect()), key=str) == brute_repeats(rows, 50)
    assert repeated_text.remove_repeats(documents(spark, [])).count() == 0


def test_more_text_is_sorted_by_more_tasks(spark, monkeypatch):
    rng = random.Random(7)
    shared = prose(rng, 60)
    rows = [(i, prose(rng, 10) + shared[i:]) for i in range(30)]
    tasks, ranges = [], repeated_text.repeated_ranges
    monkeypatch.setattr(repeated_text, "PIECES_IN_TASK", 20)
    monkeypatch.setattr(repeated_text, "repeated_ranges", lambda pieces, length, shards, room: (
        tasks.append(shards), ranges(pieces, length, shards, room))[1])
    found = repeated_text.remove_repeats(documents(spark, rows))
    assert sorted((tuple(r)[:5] for r in found.collect()), key=str) == brute_repeats(rows, 50)
    assert tasks[0] > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_task_sorts_its_text_in_several_turns(spark):
    rng = random.Random(8)
    shared = prose(rng, 400)
    docs = repeated_text._rows(documents(spark, [(i, shared[i:]) for i in range(6)]))
    pieces, tasks = repeated_text.shared_pieces(docs, 50, 0, 2)
    assert tasks == 2 and pieces.select("shard").distinct().count() == 2 * repeated_text.TURNS


def test_stretches_do_not_depend_on_neighbours_or_blocks(monkeypatch):
    rng = random.Random(5)
    texts = [t.encode() for t in ("", prose(rng, 500), "a" * 700, "", "b" * 49, prose(rng, 40), "a" * 130, "")]
    alone = [np.array(repeated_text.stretches([t], 50)) + [[len(b"".join(texts[:i]))], [0], [0]] for i, t in enumerate(texts)]
    for block in (64, 1000, 1 << 16):
        monkeypatch.setattr(repeated_text, "BLOCK", block)
        assert (np.array(repeated_text.stretches(texts, 50)) == np.concatenate(alone, axis=1)).all()


def test_stretches_cover_every_window_once():
    rng = random.Random(1)
    texts = [t.encode() for t in (prose(rng, 30_000), "a" * 500, "", "a" * 50, "b" * 49, prose(rng, 9))]
    at, key, windows = repeated_text.stretches(texts, 50)
    starts = np.cumsum([0, *map(len, texts)])
    expected = [start + i for start, t in zip(starts, texts) for i in range(len(t) - 49)]
    assert [i for a, n in zip(at, windows) for i in range(a, a + n)] == expected and windows.max() <= 50


def words(text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def brute_resample(rows, target, buckets):
    def counts(texts):
        return Counter(zlib.crc32(w.encode()) % buckets for t in texts for w in words(t))
    s, t = counts(r[1] for r in rows), counts(target)
    n_s, n_t = sum(s.values()), sum(t.values())
    out = []
    for doc_id, text, *_ in rows:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (n_s + buckets) / ((s[b] + 1) * (n_t + buckets))))
                     for b in (zlib.crc32(w.encode()) % buckets for w in words(text)))
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([doc_id, len(words(text)), weight, weight + noise, None])
    fit = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for i, r in enumerate(fit[:len(fit) * 10 // 100]):
        r[4] = i + 1
    return sorted(map(tuple, out), key=str)


def test_resampling_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, rng.randint(10, 60), rng.choice(["abcd", "efgh"])).title()) for i in range(600)]
    rows += [(7000, rows[0][1])] * 30 + [(None, rows[1][1]), (None, None), (7001, ""), (7002, "é" * 90_000), (7003, "x " * 60_000)]
    target = [prose(rng, 50, "abcd") for _ in range(20)] + [None]
    found = resampling.resample(documents(spark, rows), documents(spark, [(1, t) for t in target]), buckets=500)
    assert sorted(map(tuple, found.collect()), key=str) == brute_resample(rows, target, 500)
    assert resampling.resample(documents(spark, []), documents(spark, [])).count() == 0


def test_bracket_widens_until_the_cutoff_is_inside(spark):
    rows = spark.range(5000).selectExpr("CASE WHEN id % 3 = 0 THEN 7 ELSE id END AS score")
    scores = sorted((r[0] for r in rows.collect()), reverse=True)
    for wanted in (1, 40, 2500, 3400, 4990, 5000):
        low, high, above = resampling.bracket(rows, "score", wanted, 5000, slack=0.0005)
        cutoff = scores[wanted - 1]
        assert (low is None or low <= cutoff) and (high is None or cutoff <= high)
        assert above == (0 if high is None else sum(s > high for s in scores))


def brute_collocations(rows, least, top):
    f, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            ws = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(ws)
            f[lang or "und"].update(tuple(ws[i:i + k]) for k in range(1, 5) for i in range(len(ws) - k + 1))
    out = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        absorbed = {p[i:i + k] for p, n in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                    if 100 * n >= 80 * counts[p[i:i + k]]}
        kept = []
        for p, a in frequent.items():
            if p not in absorbed:
                s, _, left, right = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                        for k in range(1, len(p)))
                kept.append((-s, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(kept)[:top])]
    return sorted(out)


def test_collocations_match_brute_force(spark):
    rng = random.Random(2)
    phrases = ["New York City", "in spite of", "a\x01b c\x00", "é ü", "x x x x x", "a b", "a\x01 b"]
    rows = [(i, " ".join(rng.choice([*phrases, *"abcdefg", "the", ". ", "\n", "\t\t", "!"]) for _ in range(60)),
             rng.choice(["en", "de", None])) for i in range(120)]
    rows += [(5, None, "en"), (5, "", None), (None, "y " * 40_000, "fr"), (6, "a b", "xx"), (6, "a b", "xx")]
    found = collocations.collocations(documents(spark, rows), least=9, top=40)
    assert sorted(map(tuple, found.collect())) == brute_collocations(rows, 9, 40)
    assert collocations.collocations(documents(spark, [])).count() == 0

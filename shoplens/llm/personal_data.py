"""Personal data in texts: patterns with a fixed meaning, and a trained tagger for other spellings.

Patterns find e-mail addresses, IP addresses, card and phone numbers in their
usual form. A character-level BiLSTM-CRF learns from those spans in their real
surroundings, also rewritten in other notations ("name (at) host.com", a phone
number without its plus sign), and adds what the patterns do not cover. It reads
only the surroundings of digits and at-signs, which every such span contains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.bilstm_crf import Tagger, encode

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
AT_SIGN = re.compile(r"@|[(\[] ?at ?[)\]]")
TRIGGER = re.compile(r"[0-9]|@|[(\[] ?at ?[)\]]")
WINDOW, STRIDE, MARGIN, CROWD = 96, 48, 32, 8

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    """Each at-sign is tried once, with the longest name before it; time is linear in the text."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        host = DOMAIN.match(text, at + 1) if start < at else None
        if host:
            end = host.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def is_plausible(kind: str, text: str) -> bool:
    digits = _digits(text)
    if kind == "email":
        return bool(AT_SIGN.search(text)) and len(text) > 6
    if kind == "ip":
        parts = [p.lstrip("0") for p in re.findall("[0-9]+", text)]
        return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return 8 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans in usual notation, by kind in the order of ``KINDS``, then by start; none overlap within a kind."""
    if not TRIGGER.search(text):
        return []
    out = list(_emails(text))
    for kind, pattern in (("ip", ADDRESS), ("card", CARD), ("phone", PHONE)):
        found = ((kind, *m.span()) for m in pattern.finditer(text))
        out += [s for s in found if is_plausible(kind, text[s[1]:s[2]])]
    return out


def _reword(kind: str, value: str, rng: np.random.Generator) -> str:
    """The same personal data in another notation."""
    pick = int(rng.integers(4))
    if kind == "email":
        return value.replace("@", (" @ ", " (at) ", "(at)", " [at] ")[pick])
    if kind == "ip":
        return value.replace(".", (" . ", ". ", "[.]", "-")[pick])
    if kind == "card":
        return (".", "/", "_", " . ")[pick].join(re.findall("[0-9]{1,4}", _digits(value)))
    digits = _digits(value)
    return (f"({digits[-10:-7]}) {digits[-7:-4]}-{digits[-4:]}", f"00{digits}", f"{digits[-10:-7]}-{digits[-7:-4]}-{digits[-4:]}",
            f"{digits[-10:-7]}.{digits[-7:-4]}.{digits[-4:]}")[pick]


def _tags(length: int, spans: list[Span]) -> np.ndarray:
    """0 outside; for kind k, 1 + 2k at the first character of a span and 2 + 2k inside it."""
    tags = np.zeros(length, np.int64)
    for kind, start, end in spans:
        k = KINDS.index(kind)
        tags[start:end] = 2 + 2 * k
        tags[start] = 1 + 2 * k
    return tags


def _example(text: str, spans: list[Span], at: int, before: int, value: str, kind: str | None) -> tuple[str, np.ndarray]:
    """A tagged window with ``value`` in place of span number ``at``, ``before`` characters after its start.

    Its other spans are tagged too; it begins and ends where it cuts none of
    them. ``kind`` is that of ``value``, or ``None`` if it is no personal data.
    """
    _, start, end = spans[at]
    low = max(0, start - before)
    low = next((b for _, a, b in spans[:at] if a < low < b), low)
    whole, moved = text[low:start] + value + text[end:], start + len(value) - end - low
    here = [(k, a - low, b - low) for k, a, b in spans[:at] if a >= low]
    here += [(kind, start - low, start - low + len(value))] if kind else []
    here += [(k, a + moved, b + moved) for k, a, b in spans[at + 1:]]
    high = next((a for _, a, b in here if a < WINDOW < b), min(WINDOW, len(whole)))
    return whole[:high], _tags(high, [s for s in here if s[2] <= high])


def labelled_windows(texts: list[tuple[str, list[Span]]], seed: int = 11) -> list[tuple[str, np.ndarray]]:
    """Training windows: a span of each text in its surroundings, as it is, rewritten, and replaced by a number that is no data."""
    rng, out = np.random.default_rng(seed), []
    for text, spans in texts:
        if not spans:
            continue
        at = int(rng.integers(len(spans)))
        kind, start, end = spans[at]
        for value in (text[start:end], _reword(kind, text[start:end], rng)):
            before = int(rng.integers(4, MARGIN))
            if before + len(value) <= WINDOW:
                out.append(_example(text, spans, at, before, value, kind))
        number = "".join(rng.choice(list("0123456789"), int(rng.integers(1, 8))))
        number = rng.choice(["", "$", "no. ", "v", "#"]) + number + rng.choice(
            ["", f".{number[:2]}", f"/{number[:2]}/20{number[:2]}", "%", f":{number[:2]}"])
        out.append(_example(text, spans, at, 40, number, None))
    return out


def apart(spans: list[Span]) -> list[Span]:
    """``spans`` by start, without those that overlap an earlier one."""
    out, free = [], 0
    for s in sorted(spans, key=lambda s: s[1]):
        if s[1] >= free:
            out.append(s)
            free = s[2]
    return out


def passages(text: str, of_each_kind: int = 4) -> list[str]:
    """Surroundings of spans drawn from the whole text, at most ``of_each_kind`` of every kind; no span is cut."""
    rng, spans, out = np.random.default_rng(len(text)), apart(pattern_spans(text)), []
    for kind in KINDS:
        own = [s for s in spans if s[0] == kind]
        for i in rng.permutation(len(own))[:of_each_kind]:
            low, high = max(0, own[i][1] - WINDOW), own[i][2] + WINDOW
            low = next((b for _, a, b in spans if a < low < b), low)
            high = next((a for _, a, b in spans if a < high < b), high)
            out.append(text[low:high])
    return out


def train(docs: DataFrame, rows: int = 1500) -> Tagger | None:
    """Fit the tagger on at most ``rows`` different passages of ``docs`` that hold spans in usual notation.

    Passages are drawn by a hash of the text; if no text has such a span, there
    is nothing to learn from and the result is ``None``.
    """
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"passage": [p for text in batch["text"] for p in passages(text)]}, dtype=object)

    found = docs.filter("text IS NOT NULL").select("text").mapInPandas(draw, "passage string").distinct()
    drawn = [r["passage"] for r in found.orderBy(F.xxhash64("passage"), "passage").limit(rows).collect()]
    windows = labelled_windows([(text, apart(pattern_spans(text))) for text in drawn])
    if not windows:
        return None
    x = encode([text for text, _ in windows], WINDOW)
    tags = np.zeros_like(x)
    for row, (_, t) in zip(tags, windows):
        row[:len(t)] = t
    tagger = Tagger(1 + 2 * len(KINDS))
    tagger.fit(x, tags)
    return tagger


def _windows(text: str) -> list[int]:
    """Starts of windows that show whole what may stand around every trigger.

    An at-sign gets a window with itself in the middle, as names and hosts can be
    long; only one of several within ``CROWD`` characters does. Around a digit,
    ``MARGIN`` characters on both sides are shown by windows ``STRIDE`` apart.
    """
    starts, last, centred = set(), -WINDOW, -WINDOW
    for m in TRIGGER.finditer(text):
        if not "0" <= m[0] <= "9":
            start = max(0, (m.start() + m.end() - WINDOW) // 2)
            if start >= centred + CROWD:
                starts.add(start)
                centred, last = start, max(last, start)
        low, high = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        while last + WINDOW < high:
            last = last + STRIDE if low <= last + STRIDE else low
            starts.add(last)
    return sorted(starts)


def _tagged(tags: np.ndarray) -> Iterator[Span]:
    """Runs of tags of one kind; a first-character tag within a run starts another span."""
    start, kind = 0, -1
    for i, tag in enumerate([*tags.tolist(), 0]):
        now = (tag - 1) // 2 if tag else -1
        if now != kind or tag % 2:
            if kind >= 0:
                yield KINDS[kind], start, i
            start, kind = i, now


def added_spans(tagger: Tagger, texts: list[str], base: list[list[Span]]) -> list[list[Span]]:
    """Spans that the tagger finds beside the ``base`` spans of each text.

    All windows of the texts are decoded together. Where windows overlap, spans
    are reconciled over the whole text: those seen by more windows come first,
    then longer ones, and none may overlap another or a base span. A span cut by
    the edge of its window is left to the window that shows it whole.
    """
    at = [(i, s) for i, text in enumerate(texts) for s in _windows(text)]
    votes: list[dict[Span, int]] = [{} for _ in texts]
    for k in range(0, len(at), 1024):
        part = at[k:k + 1024]
        tags = tagger.decode(encode([texts[i][s:s + WINDOW] for i, s in part], WINDOW))
        for (i, s), row in zip(part, tags):
            shown = min(WINDOW, len(texts[i]) - s)
            for kind, start, end in _tagged(row[:shown]) if row.any() else ():
                whole = (start > 0 or s == 0) and (end < shown or s + end == len(texts[i]))
                if whole and is_plausible(kind, texts[i][s + start:s + end]):
                    span = kind, s + start, s + end
                    votes[i][span] = votes[i].get(span, 0) + 1
    out = []
    for text, known, found in zip(texts, base, votes):
        kept, taken = [], bytearray(len(text) if found else 0)  # a 1 for every character that a span holds
        for _, start, end in known if found else ():
            taken[start:end] = b"\1" * (end - start)
        for span in sorted(found, key=lambda s: (-found[s], s[1] - s[2], s)):
            if taken.find(1, *span[1:]) < 0:
                taken[span[1]:span[2]] = b"\1" * (span[2] - span[1])
                kept.append(span)
        out.append(kept)
    return out


def join_spans(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1:])))


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Find personal data in every whole ``text``, one row per row of ``docs``.

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the
    spans in usual notation; ``base_sha256``, the digest of their list; and
    ``spans``, which also has those the tagger adds. A span is written
    kind:start:end in code points. A null text counts as empty.
    """
    kinds = ", ".join(f"n_{k} long" for k in KINDS)

    @F.pandas_udf(f"{kinds}, base string, spans string")
    def find(column: pd.Series) -> pd.DataFrame:
        texts = column.fillna("").tolist()
        base = [pattern_spans(t) for t in texts]
        more = added_spans(tagger, texts, base) if tagger else [[] for _ in texts]
        out = [(*(sum(s[0] == k for s in b) for k in KINDS), join_spans(b), join_spans(b + m)) for b, m in zip(base, more)]
        return pd.DataFrame(out, columns=[*(f"n_{k}" for k in KINDS), "base", "spans"])

    return docs.select("doc_id", find("text").alias("_f")).select(
        "doc_id", *(f"_f.n_{k}" for k in KINDS), F.sha2("_f.base", 256).alias("base_sha256"), "_f.spans")

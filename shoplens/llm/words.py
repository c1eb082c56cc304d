"""Words of a text as 64-bit hashes, computed for a whole text at once with numpy.

A word is a run of digits, letters a-z in either case, and characters beyond
ASCII. Upper-case A-Z counts as lower case; other characters stay as they are.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that nearby inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random-looking value for each byte of a word; 0 for bytes between words."""
    values = np.zeros(256, np.uint64)
    code = np.arange(256, dtype=np.uint64)
    lower = np.where((code >= 65) & (code <= 90), code + np.uint64(32), code)
    inside = (code >= 128) | ((lower >= 97) & (lower <= 122)) | ((code >= 48) & (code <= 57))
    values[inside] = mix((lower[inside] + np.uint64(1)) * _BASE) | np.uint64(1)
    return values


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_VALUES = _byte_values()
_UP = _powers(_BASE, 2 * _BLOCK + 1)
_DOWN = _powers(_INVERSE, 2 * _BLOCK + 1)


def _block_words(data: np.ndarray) -> np.ndarray:
    n = len(data)
    up, down = (_UP, _DOWN) if n < len(_UP) else (_powers(_BASE, n + 1), _powers(_INVERSE, n + 1))
    values = _VALUES[data]
    inside = np.zeros(n + 2, np.int8)
    inside[1:-1] = values != 0
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * up[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of ``text`` in order; none for a null.

    Long texts are read in blocks that end between words, so memory beyond the
    text itself stays bounded unless a single word is longer than a block.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    out, start = [], 0
    while len(data) - start > 2 * _BLOCK:
        end = start + _BLOCK
        while end < len(data) and _VALUES[data[end]] != 0:
            end += 1
        out.append(_block_words(data[start:end]))
        start = end
    out.append(_block_words(data[start:]))
    return np.concatenate(out) if len(out) > 1 else out[0]


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(size, len(words))):
        total = total * _BASE + words[i:i + n]
    return np.unique(mix(total))

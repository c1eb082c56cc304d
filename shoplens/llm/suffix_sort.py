"""External suffix sorting by induction, with common-prefix lengths carried along.

A suffix is one symbol followed by a shorter suffix. So once some suffixes are
in order, the order of those that start one symbol earlier follows from it: going
through the sorted ones, each puts its predecessor at the end of the queue of
that symbol. The length of the prefix that two neighbours share travels with them:
it is one more than the least value between the suffixes that they came from.
Queues keep a bounded number of suffixes in memory and the rest in files.

Prefixes are compared up to ``depth`` symbols. That is enough to find equal
strings of that length, and it ends the recursion at its first level: the
suffixes that start the induction are sorted by their next ``depth`` symbols.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 18
SUFFIX = np.dtype([("at", "<i8"), ("shared", "u1")])


class SymbolQueues:
    """A first-in, first-out queue of suffixes for each symbol; beyond ``room`` suffixes they go to files in ``folder``."""

    def __init__(self, folder: str, room: int):
        self.folder, self.room, self.held = folder, room, 0
        self.waiting = defaultdict(list)
        self.files = defaultdict(list)

    def put(self, symbol: int, suffixes: np.ndarray) -> None:
        self.waiting[symbol].append(suffixes)
        self.held += len(suffixes)
        if self.held > self.room:
            self._write()

    def _write(self) -> None:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(self.folder)
        store.create_dir(root, recursive=True)
        for symbol, blocks in self.waiting.items():
            path = f"{root}/{uuid.uuid4().hex}"
            with store.open_output_stream(path, compression=None) as out:
                for block in blocks:
                    out.write(block.tobytes())
            self.files[symbol].append((store, path))
        self.waiting.clear()
        self.held = 0

    def take(self, symbol: int, backwards: bool = False) -> Iterator[np.ndarray]:
        """Blocks of what the queue of ``symbol`` holds now, which leaves it; ``backwards`` gives the last suffix first."""
        files, blocks = self.files.pop(symbol, []), self.waiting.pop(symbol, [])
        self.held -= sum(map(len, blocks))
        step = -1 if backwards else 1
        if not backwards:
            yield from self._read(files, step)
        if blocks:
            whole = np.concatenate(blocks)[::step]
            yield from (whole[i:i + BLOCK] for i in range(0, len(whole), BLOCK))
        if backwards:
            yield from self._read(files[::-1], step)

    @staticmethod
    def _read(files: list, step: int) -> Iterator[np.ndarray]:
        for store, path in files:
            with store.open_input_file(path) as source:
                size = source.size() // SUFFIX.itemsize
                for i in list(range(0, size, BLOCK))[::step]:
                    n = min(BLOCK, size - i)
                    yield np.frombuffer(source.read_at(n * SUFFIX.itemsize, i * SUFFIX.itemsize), SUFFIX)[::step]
            store.delete_file(path)


class _Induction:
    """Queues the predecessors of suffixes that come by in order, with the prefix lengths they share."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, depth: int, queues: SymbolQueues):
        self.text, self.wanted, self.depth, self.queues = text, wanted, depth, queues
        self.least = np.full(256, 255, np.uint8)  # least shared length since the last suffix queued for each symbol
        self.used = np.zeros(256, bool)

    def pass_on(self, suffixes: np.ndarray) -> None:
        shared, before = suffixes["shared"], suffixes["at"] - 1
        source = np.flatnonzero((before >= 0) & self.wanted[before])
        symbols = self.text[before[source]]
        order = np.argsort(symbols, kind="stable")
        source, symbols = source[order], symbols[order]
        first = np.flatnonzero(np.diff(symbols, prepend=-1 if not len(symbols) else int(symbols[0]) - 1 & 255))
        values = np.empty(len(source), np.uint8)
        if len(source):
            values[1:] = _least_between(shared, source[:-1], source[1:], np.diff(symbols) == 0)
            heads = symbols[first]
            values[first] = np.minimum(self.least[heads], np.minimum.accumulate(shared)[source[first]])
            values = np.minimum(values, self.depth - 1) + np.uint8(1)
            values[first[~self.used[heads]]] = 0
            self.used[heads] = True
        self.least = np.minimum(self.least, shared.min())
        if len(source):
            last = np.append(first[1:], len(source)) - 1
            after = np.append(np.minimum.accumulate(shared[::-1])[::-1], np.uint8(255))
            self.least[symbols[last]] = after[source[last] + 1]
            queued = np.empty(len(source), SUFFIX)
            queued["at"], queued["shared"] = before[source], values
            for i, j in zip(first, last):
                self.queues.put(int(symbols[i]), queued[i:j + 1])


def _least_between(values: np.ndarray, low: np.ndarray, high: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Least of ``values[low + 1:high + 1]`` for each pair that is asked for, from minima over powers of two."""
    out = np.zeros(len(low), np.uint8)
    at = np.flatnonzero(asked)
    low, width = low[at] + 1, high[at] - low[at]
    level = np.frexp(width)[1] - 1
    minima = values
    for k in range(int(level.max(initial=-1)) + 1):
        if k:
            minima = np.minimum(minima[:-(1 << k - 1)], minima[1 << k - 1:])
        here = np.flatnonzero(level == k)
        out[at[here]] = np.minimum(minima[low[here]], minima[low[here] + width[here] - (1 << k)])
    return out


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether the suffix at each place is smaller than the next one; ends of strings count as such."""
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    following = np.append(text[ends[:-1] + 1], 255)
    return np.repeat((text[ends] < following) | (text[ends] == 0), np.diff(ends, prepend=-1))


def _shared(text: np.ndarray, a: int, b: int, depth: int) -> int:
    x, y = text[a:a + depth], text[b:b + depth]
    n = min(len(x), len(y))
    stop = np.flatnonzero((x[:n] != y[:n]) | (x[:n] == 0))
    return int(stop[0]) if len(stop) else n


def _sorted_seeds(text: np.ndarray, places: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes at ``places`` in order of their next ``depth`` symbols within their string; strings end at ``ends``."""
    strings = np.lib.stride_tricks.sliding_window_view(text, depth)[places]
    left = ends[np.searchsorted(ends, places)] - places
    shown = np.tri(depth + 1, depth, -1, np.uint8) * np.uint8(255)  # row n lets the first n symbols through
    strings &= shown[np.minimum(left, depth)]
    start = np.zeros((len(places), 8), np.uint8)
    start[:, :min(8, depth)] = strings[:, :8]
    start = start.view(">u8")[:, 0].astype(np.uint64)
    order = np.argsort(start, kind="stable")
    same = np.diff(start[order]) == 0  # only suffixes that start alike are compared in full
    alike = np.flatnonzero(np.append(same, False) | np.append(False, same))
    order[alike] = order[alike][np.argsort(strings[order[alike]].view(f"S{depth}")[:, 0], kind="stable")]
    strings = strings[order]
    out = np.zeros(len(places), SUFFIX)
    out["at"] = places[order]
    same = (strings[1:] == strings[:-1]) & (strings[1:] != 0)
    out["shared"][1:] = np.where(same.all(axis=1), depth, np.argmin(same, axis=1))
    return out


def suffixes_in_order(text: np.ndarray, depth: int, folder: str, room: int = 20_000_000) -> Iterator[np.ndarray]:
    """Blocks of all suffixes of the strings in ``text``, largest first.

    ``text`` holds bytes from 1 to 255 and a 0 after every string. In a block,
    ``at`` is where a suffix starts and ``shared`` how many symbols (``depth`` at
    most) it has in common with the suffix given before it. Suffixes that agree
    in ``depth`` symbols, or to the end of their strings, come in any order.
    """
    rising = _rising(text)
    padded = np.append(text, np.zeros(depth, np.uint8))
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    seeds = seeds[np.argsort(text[seeds], kind="stable")]
    limits = np.searchsorted(text[seeds], np.arange(257))
    ends = np.flatnonzero(text == 0)
    queues, falling = SymbolQueues(folder, room), SymbolQueues(folder, room)

    upwards = _Induction(text, ~rising, depth, queues)
    for symbol in range(256):
        last = None
        while symbol in queues.waiting or symbol in queues.files:
            for block in queues.take(symbol):
                upwards.pass_on(block)
                falling.put(symbol, block)
                last = int(block["at"][-1])
        places = seeds[limits[symbol]:limits[symbol + 1]]
        if len(places):
            block = np.zeros(len(places), SUFFIX)
            block["at"] = places
            if symbol:
                block = _sorted_seeds(padded, places, ends, depth)
                block["shared"][0] = 0 if last is None else _shared(text, last, int(block["at"][0]), depth)
            for i in range(0, len(block), BLOCK):
                upwards.pass_on(block[i:i + BLOCK])

    downwards = _Induction(text, rising & (text != 0), depth, queues)
    for symbol in range(255, 0, -1):
        last = None
        while symbol in queues.waiting or symbol in queues.files:
            for block in queues.take(symbol):
                downwards.pass_on(block)
                yield block
                last = int(block["at"][-1])
        shared = None
        for block in falling.take(symbol, backwards=True):
            turned = block.copy()  # the shared length now belongs to the pair's other suffix
            first = _shared(text, last, int(block["at"][0]), depth) if shared is None and last is not None else shared or 0
            turned["shared"][0], turned["shared"][1:] = first, block["shared"][:-1]
            shared = int(block["shared"][-1])
            downwards.pass_on(turned)
            yield turned

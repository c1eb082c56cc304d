"""Tokenizers read from a vocabulary file, and the places where their output can be cut."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np

MAX_CACHED_WORDS = 1_000_000


@lru_cache(maxsize=2)
def load(path: str):
    """The tokenizer of a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file, once per process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceTokenizer(path) if path.endswith(".model") else WordTokenizer(path)


class _KnownWords(dict):
    """Token ids of words as bytes; a word that is new is encoded when it is asked for.

    One that ends in a comma or full stop after an ASCII letter or digit, or has
    capitals, follows from its plain form. Other letters can change into a letter
    and a mark that joins the sign, so their words are encoded with it. ``older`` holds words known before the last clean-up.
    """

    def __init__(self, inner, older: dict):
        super().__init__({"": b""})
        self.inner, self.older = inner, older
        self.ignores_case = inner.normalizer is not None and inner.normalizer.normalize_str("aBC") == "abc"
        self.model = inner.model
        probe = "abcxyzing"  # whether small letters reach the merges as they are, with no step in between
        self.merges_alone = self.ignores_case and [t.id for t in self.model.tokenize(probe)] == inner.encode(probe, add_special_tokens=False).ids

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if word[-1] in ",." and word[-2:-1].isalnum() and word[-2].isascii():
                ids = self[word[:-1]] + self[word[-1]]
            elif self.ignores_case and word.isascii() and word.isalpha() and not word.islower():
                ids = self[word.lower()]
            elif self.merges_alone and word.isascii() and word.isalpha():
                ids = array("I", [t.id for t in self.model.tokenize(word)]).tobytes()
            else:
                ids = array("I", self.inner.encode_batch_fast([word], add_special_tokens=False)[0].ids).tobytes()
        self[word] = ids
        return ids


class WordTokenizer:
    """A tokenizer of the ``tokenizers`` library that splits texts into words before it merges."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.inner = Tokenizer.from_file(path)
        self.inner.no_truncation()
        self.inner.no_padding()
        self._known = _KnownWords(self.inner, {})
        self._drops_spaces = self._are_spaces_dropped()

    def _are_spaces_dropped(self) -> bool:
        """Whether a space always ends a word and leaves no token, so that words can be encoded alone."""
        split = self.inner.pre_tokenizer
        if split is None:
            return False
        probe = split.pre_tokenize_str("a  b! c")
        return [span for _, span in probe] == [(0, 1), (3, 4), (4, 5), (6, 7)]

    def counts(self, texts: list[str]) -> list[int]:
        if self._drops_spaces:
            return [len(self.ids(t)) for t in texts]
        return [len(e) for e in self.inner.encode_batch_fast(texts, add_special_tokens=False)]

    def forget_rare(self) -> None:
        """Free the words not met since the last clean-up, as the process may go on to other work."""
        self._known.older = {}

    def boundaries(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        """Number of tokens; starts of words that can begin a separate encoding; tokens before each.

        Merging never crosses a word, and words are found from left to right
        without looking back, so from a common start of a word on, two
        encodings of the same characters agree. An ASCII character there also
        keeps normalisation from joining it to what stands before. The last two
        words are left out, as the end of the text may have cut them short.
        """
        e = self.inner.encode(text, add_special_tokens=False)
        words = np.array([-1 if w is None else w for w in e.word_ids], np.int64)
        starts = np.array([s for s, _ in e.offsets], np.int64)
        first = np.flatnonzero(np.diff(words, prepend=-2) != 0)[:-2]
        first = first[[text[s].isascii() for s in starts[first]]] if len(first) else first
        return len(words), starts[first], first

    def ids(self, text: str) -> np.ndarray:
        """Token ids of a whole text, without special tokens added.

        Where spaces end words, each distinct word is encoded once per process
        and remembered. Once many are known, those not met again for long are
        forgotten.
        """
        if not self._drops_spaces:
            return np.array(self.inner.encode(text, add_special_tokens=False).ids, np.uint32)
        if len(self._known) > MAX_CACHED_WORDS // 2:
            self._known.older = {}
            self._known = _KnownWords(self.inner, self._known)
        words = text.replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self._known.__getitem__, words)), np.uint32)


class PieceTokenizer:
    """A sentencepiece model; a piece never holds a space after another character."""

    SPACE = "▁"

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.inner = SentencePieceProcessor(model_file=path)
        pieces = (self.inner.id_to_piece(i) for i in range(self.inner.get_piece_size()))
        self._cuts_at_spaces = all(self.SPACE not in p.lstrip(self.SPACE) for p in pieces)

    def counts(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.inner.encode(texts, num_threads=1)]

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.inner.encode(text), np.uint32)

    def forget_rare(self) -> None:
        """Nothing is remembered."""

    def boundaries(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        """As for words: no piece reaches from a character over the space that follows it."""
        pieces = self.inner.encode(text, return_type="proto").pieces
        if not self._cuts_at_spaces:
            return len(pieces), np.zeros(0, np.int64), np.zeros(0, np.int64)
        data = text.encode("utf-8", "replace")
        cuts = [(p.begin, i) for i, p in enumerate(pieces)
                if i and p.piece.startswith(self.SPACE) and not pieces[i - 1].piece.endswith(self.SPACE)
                and data[p.begin:p.begin + 1] == b" " and b" " < data[p.begin + 1:p.begin + 2] < b"\x7f"][:-2]
        return len(pieces), _characters(data, [s for s, _ in cuts]), np.array([i for _, i in cuts], np.int64)


def _characters(data: bytes, places: list[int]) -> np.ndarray:
    """Character positions of byte positions in UTF-8 text."""
    starts = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
    return np.concatenate([[0], np.cumsum(starts)])[np.array(places, np.int64)]

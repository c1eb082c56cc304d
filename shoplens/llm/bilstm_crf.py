"""A character tagger in numpy: bidirectional LSTM scores under a linear-chain CRF."""

from __future__ import annotations

import numpy as np


def _code_table() -> np.ndarray:
    """A class for each code point below 128 and one for all others; digits share a class, as do letters of a case."""
    table = np.arange(128, dtype=np.int64)
    table[ord("0"):ord("9") + 1] = ord("0")
    table[ord("a"):ord("z") + 1] = ord("a")
    table[ord("A"):ord("Z") + 1] = ord("A")
    table[:32] = 32
    return table


CODES = _code_table()
PAD, OTHER, N_CODES = 0, 127, 128


def encode(texts: list[str], length: int) -> np.ndarray:
    """Character classes of ``texts``, filled up to ``length`` with ``PAD``."""
    out = np.full((len(texts), length), PAD, np.int64)
    for row, text in zip(out, texts):
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        row[:len(codes)] = np.where(codes < 127, CODES[np.minimum(codes, 127)], OTHER)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Tags every character with one of ``n_tags`` tags; all weights are in ``w``."""

    def __init__(self, n_tags: int, width: int = 16, seed: int = 3):
        rng, self.width, self.n_tags = np.random.default_rng(seed), width, n_tags
        small = lambda *shape: rng.normal(0, 0.15, shape).astype(np.float32)
        self.w = {"out": small(2 * width, n_tags), "bias": np.zeros(n_tags, np.float32), "step": small(n_tags, n_tags)}
        for side in ("right", "left"):
            self.w |= {f"{side}_in": small(N_CODES, 4 * width), f"{side}_back": small(width, 4 * width)}
            self.w[f"{side}_in"][:, width:2 * width] += 0.5

    def _run(self, x: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """Hidden states along the rows of ``x``; the gates of every step go to ``keep`` for training."""
        n, length, k = len(x), x.shape[1], self.width
        h = c = np.zeros((n, k), np.float32)
        out = np.empty((n, length, k), np.float32)
        for t in range(length) if side == "right" else range(length - 1, -1, -1):
            z = self.w[f"{side}_in"][x[:, t]] + h @ self.w[f"{side}_back"]
            gates, new = _sigmoid(z[:, :3 * k]), np.tanh(z[:, 3 * k:])
            i, f, o = gates[:, :k], gates[:, k:2 * k], gates[:, 2 * k:]
            past_h, past_c = h, c
            c = f * c + i * new
            squashed = np.tanh(c)
            h = o * squashed
            out[:, t] = h
            if keep is not None:
                keep.append((t, i, f, o, new, squashed, past_h, past_c))
        return out

    def _run_back(self, x: np.ndarray, side: str, kept: list, d_out: np.ndarray, grad: dict) -> None:
        k = self.width
        d_h = d_c = np.zeros((len(x), k), np.float32)
        for t, i, f, o, new, squashed, past_h, past_c in reversed(kept):
            d_h = d_h + d_out[:, t]
            d_c = d_c + d_h * o * (1 - squashed**2)
            d_z = np.concatenate([d_c * new * i * (1 - i), d_c * past_c * f * (1 - f), d_h * squashed * o * (1 - o),
                                  d_c * i * (1 - new**2)], axis=1)
            np.add.at(grad[f"{side}_in"], x[:, t], d_z)
            grad[f"{side}_back"] += past_h.T @ d_z
            d_h, d_c = d_z @ self.w[f"{side}_back"].T, d_c * f

    def scores(self, x: np.ndarray) -> np.ndarray:
        hidden = np.concatenate([self._run(x, "right"), self._run(x, "left")], axis=2)
        return hidden @ self.w["out"] + self.w["bias"]

    def loss_and_gradient(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of ``tags`` and its gradient for every weight."""
        grad = {name: np.zeros_like(v) for name, v in self.w.items()}
        kept_right, kept_left = [], []
        hidden = np.concatenate([self._run(x, "right", kept_right), self._run(x, "left", kept_left)], axis=2)
        scores, step = hidden @ self.w["out"] + self.w["bias"], self.w["step"]
        n, length, m = scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + step, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            behind[:, t] = _log_sum(step + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        rows = np.arange(n)[:, None]
        gold = scores[rows, np.arange(length), tags].sum() + step[tags[:, :-1], tags[:, 1:]].sum()
        d_scores = np.exp(ahead + behind - total[:, None, None])
        d_scores[rows, np.arange(length), tags] -= 1
        for t in range(1, length):
            both = ahead[:, t - 1, :, None] + step + (scores[:, t] + behind[:, t])[:, None, :] - total[:, None, None]
            grad["step"] += np.exp(both).sum(axis=0)
        np.subtract.at(grad["step"], (tags[:, :-1], tags[:, 1:]), 1)
        d_hidden = d_scores @ self.w["out"].T
        grad["out"] += np.tensordot(hidden, d_scores, axes=((0, 1), (0, 1)))
        grad["bias"] += d_scores.sum(axis=(0, 1))
        self._run_back(x, "right", kept_right, d_hidden[:, :, :self.width], grad)
        self._run_back(x, "left", kept_left, d_hidden[:, :, self.width:], grad)
        return float(total.sum() - gold) / n, {name: g / n for name, g in grad.items()}

    def fit(self, x: np.ndarray, tags: np.ndarray, epochs: int = 10, batch: int = 32, rate: float = 0.02, seed: int = 5) -> None:
        """Train by Adam on shuffled batches with a falling rate."""
        rng, turn = np.random.default_rng(seed), 0
        mean = {name: np.zeros_like(v) for name, v in self.w.items()}
        square = {name: np.zeros_like(v) for name, v in self.w.items()}
        for epoch in range(epochs):
            for at in np.array_split(rng.permutation(len(x)), max(1, len(x) // batch)):
                turn += 1
                for name, g in self.loss_and_gradient(x[at], tags[at])[1].items():
                    mean[name] += 0.1 * (g - mean[name])
                    square[name] += 0.01 * (g * g - square[name])
                    move = mean[name] / (1 - 0.9**turn) / (np.sqrt(square[name] / (1 - 0.99**turn)) + 1e-6)
                    self.w[name] -= rate * (1 - epoch / epochs) * move

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag sequence of every row (Viterbi)."""
        scores = self.scores(x)
        n, length, m = scores.shape
        best, came = scores[:, 0], np.empty((length, n, m), np.int8)
        for t in range(1, length):
            paths = best[:, :, None] + self.w["step"]
            came[t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + scores[:, t]
        out = np.empty((n, length), np.int64)
        out[:, -1] = best.argmax(axis=1)
        for t in range(length - 1, 0, -1):
            out[:, t - 1] = came[t][np.arange(n), out[:, t]]
        return out

"""Language identification: averaged subword embeddings under a linear softmax.

A text is lower-cased and cut into runs of two to four characters. Each run is
hashed to a row of an embedding table; the mean of the rows goes through a
linear layer and a softmax. The model is trained by stochastic gradient descent
in numpy on a bounded sample of labelled rows and then scores every text in
full. Probabilities are calibrated on sampled rows kept out of training.

The softmax always names a learned language, and is often sure of it for a text
in none of them. So a text is rejected by how usual its runs are in the language
it is taken for. The limit lies between the kept-out rows of that language and
those of the others, which stand for languages that the model has never seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LONGEST_RUN = 4
BUCKETS = 1 << 16
BLOCK = 1 << 18
DOUBT = 100  # runs of usual text that every text is given, so that a short one is not rejected for a few odd runs


def subwords(text: str) -> Iterator[np.ndarray]:
    """Buckets of the character runs of a whole text, a block of the text at a time.

    Digits, signs and white space all count as one blank, and runs of blanks
    alone are left out, so layout and numbers say nothing about the language.
    """
    for start in range(0, len(text), BLOCK):
        part = text[max(0, start - LONGEST_RUN + 1):start + BLOCK].lower()
        codes = np.frombuffer(f" {part} ".encode("utf-32-le", "replace"), np.uint32)
        codes = np.where((codes < 97) | ((codes > 122) & (codes < 170)), np.uint32(32), codes)
        rolled = codes
        for order in range(2, min(LONGEST_RUN, len(codes)) + 1):
            n = len(codes) - order + 1
            last = codes[order - 1:]
            rolled = (rolled[:n] * np.uint32(0x01000193)) ^ last
            runs = rolled[(codes[:n] != 32) | (last != 32)]
            yield (runs * np.uint32(0x9E3779B1)) >> np.uint32(16)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Two columns of ``table`` for each language.

    The first half holds each bucket's share of the language's logit (embedding
    times linear layer), the second half the logarithm of the bucket's frequency
    in the language. ``usual`` is the mean of the latter in a text of the language,
    ``limit`` the mean below which a text is rejected.
    """

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    usual: np.ndarray
    limit: np.ndarray
    scale: float = 1.0

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Likeliest language of a text, its probability, and whether the text is rejected."""
        total, n = np.zeros(self.table.shape[1]), 0
        for runs in subwords(text):
            total += self.table[runs].sum(axis=0, dtype=np.float64)
            n += len(runs)
        logits, frequency = np.split(total, 2)
        p = _softmax((logits / max(1, n) + self.bias) * self.scale)
        best = int(p.argmax())
        seen = (frequency[best] + DOUBT * self.usual[best]) / (n + DOUBT)
        return self.languages[best], float(p[best]), bool(seen < self.limit[best])


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _draw_examples(labelled: DataFrame, rows_per_language: int, runs_per_row: int) -> pd.DataFrame:
    """At most ``rows_per_language`` rows of each language, each as ``runs_per_row`` runs drawn from its whole text."""
    rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", "doc_id")
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return pd.DataFrame({"lang": [], "runs": []})
    wanted = F.lit(0.0)
    for lang, n in counts.items():
        wanted = F.when(F.col("lang") == lang, min(1.0, rows_per_language / n)).otherwise(wanted)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for lang, text in zip(batch["lang"], batch["text"]):
                found = [runs for runs in subwords(text) if len(runs)]
                if has_letter(text) and found:
                    runs = np.concatenate(found)
                    pick = np.random.default_rng(len(runs)).integers(0, len(runs), runs_per_row)
                    out.append((lang, runs[pick].astype(np.int32).tobytes()))
            yield pd.DataFrame(out, columns=["lang", "runs"])

    sample = rows.filter(share < wanted).mapInPandas(draw, "lang string, runs binary").toPandas()
    return sample.sort_values(["lang", "runs"]).groupby("lang").head(2 * rows_per_language)


def train(labelled: DataFrame, rows_per_language: int = 1500, runs_per_row: int = 256, width: int = 16,
          epochs: int = 8, rate: float = 0.5, rejected_share: float = 0.001, seed: int = 7) -> LanguageModel:
    """Fit a model on a bounded sample of ``labelled`` (``doc_id``, ``text``, ``lang``).

    About ``rows_per_language`` rows of every language are drawn by a hash of
    their id, so the sample is the same on every run. A fifth of them calibrates
    the softmax and sets the limits of rejection, which at most ``rejected_share``
    of them fall below. With ten rows or fewer nothing is calibrated, and only
    texts without a letter are rejected.
    Rows without language, text or letters are left out. Without any labelled
    row the model knows no language and every prediction is ``und``.
    """
    sample = _draw_examples(labelled, rows_per_language, runs_per_row)
    languages = sorted(sample["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), *np.zeros((3, 0)))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(sample))
    x = np.stack([np.frombuffer(b, np.int32) for b in sample["runs"]])[order]
    y = np.searchsorted(languages, sample["lang"].to_numpy(str))[order]
    held = max(1, len(x) // 5) if len(x) > 10 else 0
    table = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    linear = rng.normal(0, 0.1, (width, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for at in np.array_split(rng.permutation(np.arange(held, len(x))), max(1, (len(x) - held) // 32)):
            hidden = table[x[at]].mean(axis=1)
            error = _softmax(hidden @ linear + bias)
            error[np.arange(len(at)), y[at]] -= 1
            back = (error @ linear.T).astype(np.float32)
            linear -= step * hidden.T @ error / len(at)
            bias -= step * error.mean(axis=0)
            np.subtract.at(table, x[at].ravel(), np.repeat(step * back / 8, x.shape[1], axis=0))
    frequency = _log_frequencies(x[held:], y[held:], len(languages))
    unlimited = np.full(len(languages), -np.inf)
    model = LanguageModel(languages, np.hstack([table @ linear, frequency]), bias, np.zeros(len(languages)), unlimited)
    if held:
        _calibrate(model, x[:held], y[:held], rejected_share)
    return model


def _log_frequencies(x: np.ndarray, y: np.ndarray, n_languages: int) -> np.ndarray:
    """Logarithm of each bucket's share of the runs of every language, half a run added to each."""
    counts = np.stack([np.bincount(x[y == k].ravel(), minlength=BUCKETS) for k in range(n_languages)], axis=1) + 0.5
    return np.log(counts / counts.sum(axis=0)).astype(np.float32)


def _calibrate(model: LanguageModel, x: np.ndarray, y: np.ndarray, rejected_share: float) -> None:
    means = np.stack([model.table[runs].mean(axis=0, dtype=np.float64) for runs in x])
    logits, frequency = np.split(means, 2, axis=1)
    logits = logits + model.bias
    picked = np.arange(len(y))
    loss = {s: -np.log(_softmax(logits * s)[picked, y] + 1e-12).mean() for s in np.geomspace(0.1, 10, 41)}
    model.scale = min(loss, key=loss.get)
    for k in np.unique(y):
        own, others = frequency[y == k, k], frequency[y != k, k]
        model.usual[k] = np.median(own)
        lowest = np.quantile(own, rejected_share, method="lower")
        # Without a second language, text in which all runs are equally frequent stands for the others.
        strange = np.quantile(others, 0.95) if len(others) else -np.log(BUCKETS)
        model.limit[k] = min(lowest, (lowest + strange) / 2)


def language(model: LanguageModel, text: str = "text") -> Column:
    """A struct of ``lang``, ``score`` and ``rejected`` for the whole text in a column.

    ``lang`` is the likeliest language, even where the text is rejected because
    its character runs are too unusual in that language. A null text and one without a letter
    are ``und`` with score 0, and rejected.
    """
    @F.pandas_udf("lang string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = (model.languages and has_letter(t) for t in texts)
        out = [model.predict(t) if k else (UNKNOWN, 0.0, True) for t, k in zip(texts, known)]
        return pd.DataFrame(out, columns=["lang", "score", "rejected"])

    return predict(F.col(text))


def learnable(docs: DataFrame) -> DataFrame:
    """Rows that a model may learn from; the other fifth, by a checksum of the id, measures its accuracy."""
    return docs.filter(~held_out())


def held_out(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``held_out``, ``lang_pred``, ``score``, ``rejected``."""
    return docs.select("doc_id", held_out().alias("held_out"), language(model).alias("_p")).select(
        "doc_id", "held_out", F.col("_p.lang").alias("lang_pred"), "_p.score", "_p.rejected")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the rows whose language the model rejects, columns unchanged.

    Rows with a null text or one without a letter go too; repeated rows are judged alike.
    """
    named = docs.select(F.struct(*docs.columns).alias("_row"), language(model).alias("_p"))
    return named.filter(~F.col("_p.rejected")).select("_row.*")

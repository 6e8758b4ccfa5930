"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

The features of a text are the counts of the character n-grams of its
lower-cased words, word edges included. Each count is multiplied by the log
ratio of the n-gram's frequency in toxic and in other texts, and a logistic
regression is fitted to these scaled counts. A text's score is therefore a sum
over its words, and each distinct word is worked out once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from scorecard.llm.samples import middle, sample_texts
from scorecard.llm.words import WordTable, code_points, word_sums

SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 20


def ngrams(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of the words, and the number of the word that each comes from."""
    points, blanks, owner = code_points(words)
    inner = np.zeros(len(points) + 1, np.int64)
    inner[blanks + 1] = 1
    inner = np.cumsum(inner)
    found, owners = [], []
    mixed = np.zeros(len(points), np.uint64)
    for size in range(1, max(SIZES) + 1):
        mixed = mixed[: len(points) - size + 1] * np.uint64(0x9E3779B97F4A7C15) + points[size - 1 :]
        if size in SIZES:
            start = np.arange(len(mixed))
            whole = inner[start + size - 1] == inner[start + 1]  # a blank at either end only
            code = (mixed[whole] + np.uint64(size)) * np.uint64(0xD6E8FEB86659FD93)
            found.append((code >> np.uint64(44)).astype(np.int64))
            owners.append(owner[:-1][start[whole]])
    return np.concatenate(found), np.concatenate(owners)


class ToxicityModel:
    """One weight per hashed n-gram, and a constant."""

    def __init__(self, weights: np.ndarray, constant: float):
        self.weights, self.constant = weights.astype(np.float32), constant
        self.table = WordTable(self._words)

    def _words(self, words: list[str]) -> np.ndarray:
        codes, owners = ngrams(words)
        return np.bincount(owners, self.weights[codes], len(words))[:, None]

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability of being toxic; a text without words has the model's constant alone."""
        sums, _ = word_sums(texts, self.table, 1)
        return 1 / (1 + np.exp(-np.clip(sums[:, 0] + self.constant, -50, 50)))


def _counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text and how often each occurs."""
    words = (text or "").lower().split()
    return np.unique(ngrams(words)[0] if words else np.zeros(0, np.int64), return_counts=True)


def fit(texts: Sequence[str | None], toxic: Sequence[int], least_share: float = 0.004, least_ratio: float = 1.5, penalty: float = 1e-3, steps: int = 100) -> ToxicityModel:
    """Fit the model.

    N-grams in less than ``least_share`` of the texts, or about as frequent in both
    classes (log ratio under ``least_ratio``), get no weight.
    """
    y = np.asarray(toxic, float)
    if not 0 < y.sum() < len(y):
        return ToxicityModel(np.zeros(BUCKETS), float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))))
    there = np.ones((2, BUCKETS))  # texts of each class that have an n-gram
    for text, label in zip(texts, toxic):
        there[int(label), _counts(text)[0]] += 1
    ratio = np.log(there[1] / (y.sum() + 2)) - np.log(there[0] / (len(y) - y.sum() + 2))
    ratio[(there.sum(axis=0) - 2 < max(3, least_share * len(y))) | (np.abs(ratio) < least_ratio)] = 0
    rows, columns, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    for i, text in enumerate(texts):
        codes, count = _counts(text)
        used = ratio[codes] != 0
        rows.append(np.full(used.sum(), i))
        columns.append(codes[used])
        values.append(count[used] * ratio[codes[used]])
    row, column, value = map(np.concatenate, (rows, columns, values))
    codes, column = np.unique(column, return_inverse=True)
    weight, constant = np.zeros(len(codes)), 0.0
    balance = np.where(y > 0, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    square, square_constant = np.full(len(codes), 1e-8), 1e-8
    for _ in range(steps):  # gradient descent with a step size per weight
        margin = np.bincount(row, value * weight[column], len(y)) + constant
        error = balance * (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - y) / len(y)
        slope = np.bincount(column, value * error[row], len(codes)) + penalty * weight / len(y)
        square, square_constant = square + slope**2, square_constant + error.sum() ** 2
        weight, constant = weight - 0.1 * slope / np.sqrt(square), constant - 0.1 * error.sum() / np.sqrt(square_constant)
    weights = np.zeros(BUCKETS)
    weights[codes] = weight * ratio[codes]
    return ToxicityModel(weights, constant)


def fit_on(docs: DataFrame, labels: DataFrame, per_class: int = 1500, longest: int = 30_000) -> ToxicityModel:
    """Fit on at most ``per_class`` toxic and as many other documents.

    ``docs`` holds (doc_id, text), ``labels`` (doc_id, toxic) for some of them.

    Of a text beyond ``longest`` characters, so many from its middle are learned,
    so what reaches the driver is bounded. Rows without text or label are left out.
    """
    pieces = docs.where("text is not null").select("doc_id", middle(F.col("text"), longest).alias("text"))
    rows = sample_texts(pieces, labels, "toxic", per_class).collect()
    return fit([r.text for r in rows], [r.toxic for r in rows])


def toxicity(docs: DataFrame, model: ToxicityModel, text: Column) -> Column:
    """Column with the toxicity score (0 to 1) of a text column; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts.to_pylist()))

    return score(text)

"""Text quality by a generalised additive model with pairwise interactions.

Each text is described by a few shape figures (shares of capitals, of
punctuation, of repeated words and so on). Every figure is cut into bins, and
cyclic boosting of shallow trees learns one lookup table per figure and then
one per useful pair of figures. A score is the sum of the table entries at the
text's bins, so each term can be read and plotted.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from scorecard.llm.samples import sample_texts
from scorecard.llm.words import parts

FIGURES = (
    "log_words",
    "word_length",
    "distinct_share",
    "repeat_share",
    "capital_share",
    "digit_share",
    "mark_share",
    "symbol_share",
    "non_ascii_share",
    "line_share",
)
_BYTES = np.arange(256)
_CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, list(b".,;:!?'\"()-")),
    (_BYTES > 32) & (_BYTES < 127) & np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
    _BYTES >= 128,
    _BYTES == 10,
]).T.astype(float)


def figures(text: str | None) -> np.ndarray:
    """The figures of one text, in the order of ``FIGURES``; all 0 for null or no words."""
    counts, words, letters, repeats = np.zeros(256), 0, 0, 0
    distinct: set[int] = set()
    for part in parts(text or ""):
        counts += np.bincount(np.frombuffer(part.encode("utf-8", "replace"), np.uint8), minlength=256)
        found = part.split()
        words += len(found)
        letters += sum(map(len, found))
        repeats += sum(map(eq, found, found[1:]))
        distinct.update(map(hash, found))
    if not words:
        return np.zeros(len(FIGURES))
    return np.concatenate([[np.log1p(words), letters / words, len(distinct) / words, repeats / words], counts @ _CLASSES / counts.sum()])


def _cuts(slope: np.ndarray, curve: np.ndarray, depth: int) -> np.ndarray:
    """Best step function over ordered bins: a tree of the given depth, as one value per bin."""
    total, weight = slope.sum(), curve.sum()
    if depth and len(slope) > 1:
        left, heavy = np.cumsum(slope)[:-1], np.cumsum(curve)[:-1]
        gain = left**2 / (heavy + 1) + (total - left) ** 2 / (weight - heavy + 1)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > total**2 / (weight + 1) + 1e-9:
            return np.concatenate([_cuts(slope[:cut], curve[:cut], depth - 1), _cuts(slope[cut:], curve[cut:], depth - 1)])
    return np.full(len(slope), total / (weight + 1))


def _quarters(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """A tree over two binned figures: one cut of the first, then one of the second on either side."""
    rows = _cuts(slope.sum(axis=1), curve.sum(axis=1), 1)
    out = np.empty_like(slope)
    for side in np.unique(rows):
        own = rows == side
        out[own] = _cuts(slope[own].sum(axis=0), curve[own].sum(axis=0), 1)
    return out


class QualityModel:
    """Lookup tables per figure and per pair of figures, and a constant."""

    def __init__(self, edges: list[np.ndarray], constant: float):
        self.edges, self.constant = edges, constant
        self.single = [np.zeros(len(e) + 1) for e in edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of figures."""
        at = self.bins(x)
        total = self.constant + sum(table[at[i]] for i, table in enumerate(self.single))
        total = total + sum(table[at[i], at[j]] for (i, j), table in self.pairs.items())
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def fit(x: np.ndarray, good: Sequence[int], bins: int = 32, rounds: int = 60, pairs: int = 5, rate: float = 0.2) -> QualityModel:
    """Boost the tables of all single figures in turn, then those of the ``pairs`` best pairs."""
    y = np.asarray(good, float)
    if not len(y):
        return QualityModel([np.zeros(0)] * len(FIGURES), 0.0)
    model = QualityModel([np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T], float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))))
    at = model.bins(x)
    total = np.full(len(y), model.constant)

    def sums(code: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(total, -50, 50)))
        return np.bincount(code, y - p, size), np.bincount(code, p * (1 - p), size)

    for _ in range(rounds):
        for i, table in enumerate(model.single):
            step = rate * _cuts(*sums(at[i], len(table)), 2)
            table += step
            total += step[at[i]]
    gains = {}
    for i, j in combinations(range(len(FIGURES)), 2):
        shape = (len(model.single[i]), len(model.single[j]))
        slope, curve = (s.reshape(shape) for s in sums(at[i] * shape[1] + at[j], shape[0] * shape[1]))
        gains[i, j] = float((slope * _quarters(slope, curve)).sum())
    chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.pairs = {p: np.zeros((len(model.single[p[0]]), len(model.single[p[1]]))) for p in chosen}
    for _ in range(rounds):
        for (i, j), table in model.pairs.items():
            slope, curve = (s.reshape(table.shape) for s in sums(at[i] * table.shape[1] + at[j], table.size))
            step = rate * _quarters(slope, curve)
            table += step
            total += step[at[i], at[j]]
    return model


@F.arrow_udf(ArrayType(DoubleType()))
def text_figures(texts: pa.Array) -> pa.Array:
    """Column with the figures of a text column."""
    return pa.array([figures(t.as_py()) for t in texts], pa.list_(pa.float64()))


def fit_on(docs: DataFrame, labels: DataFrame, per_class: int = 10_000) -> QualityModel:
    """Fit on at most ``per_class`` documents of each quality.

    ``docs`` holds (doc_id, text), ``labels`` (doc_id, quality) for some of them.

    Only the figures of the sampled texts reach the driver.
    """
    sample = sample_texts(docs, labels, "quality", per_class)
    rows = sample.select("quality", text_figures("text").alias("figures")).collect()
    return fit(np.array([r.figures for r in rows]).reshape(-1, len(FIGURES)), [r.quality for r in rows])


def quality(docs: DataFrame, model: QualityModel, text: Column) -> Column:
    """Column with the quality score (0 to 1) of a text column; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = [figures(t.as_py()) for t in texts]
        return pa.array(shared.value.score(np.array(rows).reshape(-1, len(FIGURES))))

    return score(text)

"""Document quality by histogram gradient-boosted trees over statistics of the text.

The statistics are ratios and averages of the whole text: no word, language, source or key enters
them. Trees are grown on the driver from a bounded sample of labelled rows and flattened into arrays,
one complete binary tree per row, which a batch of documents walks through together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions._ship import by_value
from .text import labelled_sample

by_value(__name__)

#: Labelled rows that the trees are grown from, at most.
SAMPLE_ROWS = 20_000
TREES, DEPTH, BINS, RATE, SMOOTHING, LEAST_ROWS = 60, 4, 32, 0.2, 1.0, 5

SYMBOLS, UPPER, DIGITS = b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
STOPS, ODD_STOPS, HIGH = b".,;:", b"!?", bytes(range(128, 256))


#: Number of statistics.
MEASURES = 14


def statistics(text: str | None) -> list[float]:
    """Statistics of a whole text; all zero for null, empty and blank texts."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * MEASURES
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    chars = int(sizes.sum())
    shares = [(len(raw) - len(raw.translate(None, kind))) / chars for kind in (SYMBOLS, UPPER, DIGITS, STOPS, ODD_STOPS, HIGH)]
    return [
        np.log1p(len(words)), np.log1p(len(lines)), chars / len(words), float(sizes.std()), len(words) / len(lines),
        len(set(words)) / len(words), 1 - len(set(lines)) / len(lines), float((sizes <= 3).mean()), *shares,
    ]


def _cut(bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray) -> tuple[float, int, int]:
    """Gain, column and bin of the best split of some rows: rows up to that bin go left."""
    columns = bins.shape[1]
    at = (bins + np.arange(columns) * BINS).ravel()
    sums = [np.bincount(at, np.repeat(v, columns), columns * BINS).reshape(columns, BINS).cumsum(1) for v in (gradient, hessian, np.ones(len(bins)))]
    score = lambda g, h: g * g / (h + SMOOTHING)
    left, right = [s[:, :-1] for s in sums], [s[:, -1:] - s[:, :-1] for s in sums]
    gain = score(*left[:2]) + score(*right[:2]) - score(sums[0][:, -1:], sums[1][:, -1:])
    gain = np.where((left[2] >= LEAST_ROWS) & (right[2] >= LEAST_ROWS), gain, 0)
    best = int(gain.argmax())
    return float(gain.flat[best]), best // (BINS - 1), best % (BINS - 1)


class BoostedTrees:
    """Trees for the log-odds of label 1; node i has the children 2 i + 1 and 2 i + 2."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        inner = 2**DEPTH - 1
        self.start = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        self.columns = np.zeros((TREES, inner), np.int64)
        self.limits = np.full((TREES, inner), np.inf)
        self.leaves = np.zeros((TREES, inner + 1))
        if not len(rows):
            return
        edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
        bins = np.stack([np.searchsorted(e, x, "left") for e, x in zip(edges, rows.T)], 1)
        total = np.full(len(rows), self.start)
        for tree in range(TREES):
            chance = 1 / (1 + np.exp(-total))
            gradient, hessian, node = labels - chance, chance * (1 - chance), np.zeros(len(rows), np.int64)
            for i in range(inner):
                members = np.flatnonzero(node == i)
                gain, column, cut = _cut(bins[members], gradient[members], hessian[members]) if len(members) else (0, 0, 0)
                right = np.zeros(len(members), np.int64)
                if gain > 1e-6:
                    self.columns[tree, i], self.limits[tree, i] = column, edges[column, cut]
                    right = (bins[members, column] > cut).astype(np.int64)
                node[members] = 2 * i + 1 + right
            leaf = node - inner
            g, h = (np.bincount(leaf, v, inner + 1) for v in (gradient, hessian))
            self.leaves[tree] = RATE * g / (h + SMOOTHING)
            total += self.leaves[tree, leaf]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, row = np.full(len(rows), self.start), np.arange(len(rows))
        for columns, limits, leaves in zip(self.columns, self.limits, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[row, columns[node]] > limits[node])
            total += leaves[node - len(columns)]
        return 1 / (1 + np.exp(-total))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([statistics(t) for t in texts], dtype=object)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
        sample: int = SAMPLE_ROWS) -> BoostedTrees:
    """Trees grown from ``sample`` labelled rows at most, drawn by hash of the key.

    Labels that are null or without a document are left out. Without any the score is one half.
    """
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("label"))
    rows = (labelled_sample(docs, known, sample, key, text).select("key", "label", text_statistics("text").alias("x"))
            .toPandas().sort_values(["key", "label"]))
    return BoostedTrees(np.array(rows["x"].tolist(), float).reshape(len(rows), MEASURES), rows["label"].to_numpy())


def quality_score(model: BoostedTrees, text: str | Column) -> Column:
    """Probability that each text is good, 0 to 1; defined for null and empty texts too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts], float).reshape(len(texts), MEASURES)))

    return score(text)

"""Indel similarity ratio: 200 * LCS / (len a + len b), 100 when both are empty.

The longest common subsequence is found with the bit-parallel recurrence, for many pairs side by
side: an array holds 64 characters of every first text in one number each, and one more such array for
each further 64 characters, with carries in between. It is case-sensitive and over code points. A cheap
exact upper bound, ``200 * min / (la + lb)``, is exposed so joins can drop pairs that cannot reach a
threshold before scoring.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ._ship import by_value

by_value(__name__)


#: Pairs compared side by side, and their 64-character masks at most.
PAIRS, MASKS = 2048, 1 << 20


def _characters(texts: list[str]) -> np.ndarray:
    """Code points of each text, padded with zeros."""
    width = max(1, max(map(len, texts)))
    return np.array(texts, f"<U{width}").view(np.uint32).reshape(len(texts), width)


def _lcs_lengths(a: list[str], b: list[str]) -> np.ndarray:
    """Lengths of the longest common subsequences of texts side by side."""
    a_sizes, b_sizes = (np.array([len(t) for t in x]) for x in (a, b))
    first, second, rows = _characters(a), _characters(b), np.arange(len(a))
    # The characters that occur get small numbers.
    known = np.zeros(max(first.max(), second.max()) + 1, np.int64)
    known[first.ravel()] = known[second.ravel()] = 1
    number = np.cumsum(known) - 1
    words = -(-first.shape[1] // 64)
    where = np.zeros((words, number[-1] + 1, len(a)), np.uint64)  # places of each character in each first text
    for at in range(first.shape[1]):
        inside = at < a_sizes
        where[at // 64, number[first[:, at]], rows] |= inside.astype(np.uint64) << np.uint64(at % 64)
    rest = np.full((words, len(a)), ~np.uint64(0))
    for at in range(second.shape[1]):
        hits = where[:, number[second[:, at]], rows]
        hits[:, at >= b_sizes] = 0
        carry = None
        for old, hit in zip(rest, hits):
            hit &= old
            total = old + hit
            over = total < old
            if carry is not None:
                total += carry
                over |= total < carry
            if words > 1:
                carry = over.astype(np.uint64)
            old &= ~hit
            old |= total
    common = np.zeros(len(a), np.int64)
    for w, left in enumerate(rest):
        inside = np.clip(a_sizes - 64 * w, 0, 64)
        common += np.bitwise_count(~left) - np.where(inside < 64, np.bitwise_count(~left >> np.minimum(inside, 63).astype(np.uint64)), 0)
    return common


def lcs_lengths(a: list[str], b: list[str]) -> np.ndarray:
    """Length of the longest common subsequence of each pair of texts."""
    order = sorted(range(len(a)), key=lambda i: (len(a[i]), len(b[i])))
    out = np.zeros(len(a), np.int64)
    start = 0
    while start < len(order):
        # Long texts are compared in smaller groups.
        end = min(len(order), start + PAIRS)
        while end > start + 1 and (end - start) * (1 + len(a[order[end - 1]]) // 64) * 128 > MASKS:
            end = start + (end - start) // 2
        rows = order[start:end]
        out[rows] = _lcs_lengths([a[i] for i in rows], [b[i] for i in rows])
        start = end
    return out


def indel_ratios(a: list[str | None], b: list[str | None]) -> list[float | None]:
    """Indel ratio of each pair in [0, 100]; None when either text is None."""
    lengths = lcs_lengths([x or "" for x in a], [y or "" for y in b]).tolist()
    return [None if x is None or y is None else 200.0 * lcs / (len(x) + len(y)) if x or y else 100.0 for x, y, lcs in zip(a, b, lengths)]


@F.arrow_udf(T.DoubleType())
def _ratio_udf(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(indel_ratios(a.to_pylist(), b.to_pylist()), pa.float64())


def indel_ratio(a: Column, b: Column) -> Column:
    """Indel ratio of two text columns (double)."""
    return _ratio_udf(a, b)


def ratio_upper_bound(a: Column, b: Column) -> Column:
    """Largest ratio two texts of these lengths could reach."""
    la, lb = F.length(a), F.length(b)
    return F.when(la + lb == 0, F.lit(100.0)).otherwise(F.lit(200.0) * F.least(la, lb) / (la + lb))

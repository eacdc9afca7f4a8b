"""Trigram similarity and word similarity with single-precision results.

Trigrams: lower-case the text, split it into maximal runs of Unicode letters and
digits, pad each run with two spaces in front and one behind, and take every
3-character substring. ``similarity(a, b)`` is the Jaccard ratio of the two
trigram sets (0 when both are empty). ``word_similarity(a, b)`` is the largest
Jaccard ratio between a's set and the set of any contiguous run of b's trigrams
in order of appearance, so it is asymmetric and never below ``similarity``.

Both are float32: the ratio is computed in double and rounded once to float,
which equals a float32 division of the two integer counts.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ._ship import by_value

by_value(__name__)

#: Runs of Unicode letters and digits.
WORD = re.compile(r"[^\W_]+")
#: Pairs scored side by side.
PAIRS = 1024


def trigram_list(c: Column) -> Column:
    """Ordered trigrams of ``c`` (duplicates kept), as an array of strings."""
    words = F.regexp_extract_all(F.lower(c), F.lit(r"[\p{L}\p{N}]+"), 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    return F.flatten(F.transform(
        padded, lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3))))


def trigram_set(c: Column) -> Column:
    """Distinct trigrams of ``c``."""
    return F.array_distinct(trigram_list(c))


def set_similarity(a_set: Column, b_set: Column) -> Column:
    """Jaccard ratio of two trigram sets as float32 (0 when the union is empty)."""
    inter = F.size(F.array_intersect(a_set, b_set))
    union = F.size(a_set) + F.size(b_set) - inter
    return F.when(union == 0, F.lit(0.0).cast("float")).otherwise(
        (inter.cast("double") / union.cast("double")).cast("float"))


def similarity(a: Column, b: Column) -> Column:
    """Trigram similarity of two texts (float32)."""
    return set_similarity(trigram_set(a), trigram_set(b))


def _best_runs(sizes: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Best ratio of each pair whose list repeats no trigram; ``shared``: which of its trigrams are in the set.

    A run with a given number of shared trigrams scores best where it is shortest, from one of them to another.
    """
    counts = shared.sum(axis=1)
    places = np.full((len(shared), max(1, counts.max())), 1 << 14, np.int16)
    row, at = np.nonzero(shared)
    places[row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)] = at
    best = np.zeros(len(shared), np.float32)
    for common in range(1, counts.max() + 1):
        # Ends that don't exist lie far behind and never win; pairs with fewer shared trigrams are left out.
        length = (places[:, common - 1 :] - places[:, : places.shape[1] - common + 1]).min(axis=1, where=places[:, common - 1 :] < 1 << 14, initial=1 << 14) + 1
        ratio = np.float32(common) / (sizes + length - common).astype(np.float32)
        np.maximum(best, ratio, out=best, where=counts >= common)
    return best


def _best_runs_with_repeats(sizes: np.ndarray, shared: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Best ratio of each pair: from each start on, running counts of new trigrams (codes; -1: none) give the ratios of all runs."""
    order = np.argsort(codes, axis=1, kind="stable")
    ordered = np.take_along_axis(codes, order, axis=1)
    row, at = np.nonzero(ordered[:, 1:] == ordered[:, :-1])
    before = np.full(codes.shape, -1)  # where the same trigram stood before
    before[row, order[row, at + 1]] = order[row, at]
    before[codes < 0] = codes.shape[1]
    best = np.zeros(len(codes), np.float32)
    for start in range(codes.shape[1]):
        new = before[:, start:] < start
        common = np.cumsum(new & shared[:, start:], axis=1, dtype=np.int32)
        union = np.cumsum(new, axis=1, dtype=np.int32) + sizes[:, None] - common
        best = np.maximum(best, (common.astype(np.float32) / np.maximum(union, 1).astype(np.float32)).max(axis=1))
    return best


def run_similarities(a_sets: pa.ListArray, b_lists: pa.ListArray) -> np.ndarray:
    """For each pair the largest Jaccard ratio between its set and the set of any contiguous run of its list (float32)."""
    a_sizes, b_sizes = (pc.list_value_length(x).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) for x in (a_sets, b_lists))
    encoded = pa.concat_arrays([a_sets.flatten(), b_lists.flatten()]).dictionary_encode()
    a_codes, b_codes = np.split(encoded.indices.to_numpy(), [a_sizes.sum()])
    a_starts, b_starts = np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
    inside = np.zeros((PAIRS, len(encoded.dictionary) + 1), bool)  # trigrams of each set; the last place stands for none
    best = np.zeros(len(a_sizes), np.float32)
    by_size = np.argsort(b_sizes, kind="stable")
    for rows in np.split(by_size, range(PAIRS, len(by_size), PAIRS)):
        width = int(b_sizes[rows].max(initial=0))
        if not width:
            continue
        own = np.repeat(np.arange(len(rows)), a_sizes[rows])
        members = a_codes[np.arange(len(own)) + np.repeat(a_starts[rows] - np.cumsum(a_sizes[rows]) + a_sizes[rows], a_sizes[rows])]
        inside[own, members] = True
        filled = np.arange(width) < b_sizes[rows, None]
        codes = np.full(filled.shape, -1, np.int32)
        codes[filled] = b_codes[(b_starts[rows, None] + np.arange(width))[filled]]
        shared = inside[np.arange(len(rows))[:, None], codes]
        inside[own, members] = False
        ordered = np.sort(codes, axis=1)
        repeats = ((ordered[:, 1:] == ordered[:, :-1]) & (ordered[:, 1:] >= 0)).any(axis=1) | (width >= 1 << 14)
        for part, score in ((~repeats, _best_runs), (repeats, _best_runs_with_repeats)):
            if part.any():
                more = (codes[part],) if score is _best_runs_with_repeats else ()
                best[rows[part]] = score(a_sizes[rows[part]], shared[part], *more)
    return best


def best_run_similarity(a_set, b_list) -> np.float32:
    """The same for one pair."""
    kind = pa.list_(pa.string())
    return run_similarities(pa.array([a_set], kind), pa.array([b_list], kind))[0]


def trigrams_of(texts: pa.Array) -> pa.ListArray:
    """Ordered trigrams of each text, as ``trigram_list`` gives them; equal texts are split once."""
    distinct = texts.dictionary_encode()
    lists = [[p[i : i + 3] for w in WORD.findall((t or "").lower()) for p in [f"  {w} "] for i in range(len(w) + 1)]
             for t in distinct.dictionary.to_pylist()]
    return pa.array(lists, pa.list_(pa.string())).take(distinct.indices)


@F.arrow_udf(T.FloatType())
def _run_similarity_udf(a_sets: pa.Array, b_lists: pa.Array) -> pa.Array:
    return pa.array(run_similarities(a_sets, b_lists))


@F.arrow_udf(T.FloatType())
def word_similarity_udf(a: pa.Array, b: pa.Array) -> pa.Array:
    """Word similarity of pairs of texts."""
    distinct = a.dictionary_encode()
    sets = pa.array([list(dict.fromkeys(t)) for t in trigrams_of(distinct.dictionary).to_pylist()], pa.list_(pa.string()))
    return pa.array(run_similarities(sets.take(distinct.indices), trigrams_of(b)))


def word_similarity_of(a_set: Column, b_list: Column) -> Column:
    """Word similarity from a's trigram set and b's ordered trigram list (float32)."""
    return _run_similarity_udf(a_set, b_list)


def word_similarity(a: Column, b: Column) -> Column:
    """Word similarity of text ``a`` within text ``b`` (float32); 0 where one is null."""
    # The function gets the texts themselves: Spark can't hand it parts that other columns compute as well.
    return word_similarity_udf(a, b)


def confidence(sim: Column, wsim: Column) -> Column:
    """Mean of the two float32 scores: float32 sum, then halved in double."""
    return (sim + wsim).cast("float").cast("double") / F.lit(2.0)

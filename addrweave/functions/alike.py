"""Pairs of texts with alike trigram sets within their groups, for many groups side by side.

Members that only one of two sets has bound their likeness from above. This bound takes a few operations on numbers
for each pair; only pairs that it lets through are compared member by member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ._ship import by_value
from .best_partner import CELLS, common_groups, prints

by_value(__name__)

#: Pairs compared at once, and places in the table of members that this uses at most.
PAIRS, PLACES = 1 << 16, 1 << 24


class Sets:
    """Sets as numbers of their members in one array, with the place where each starts."""

    def __init__(self, sizes: np.ndarray, codes: np.ndarray):
        self.sizes, self.codes = sizes, codes
        self.starts = np.cumsum(sizes) - sizes

    def members(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The members of some sets one after the other, each with the place of its set in ``rows``."""
        sizes = self.sizes[rows]
        owner = np.repeat(np.arange(len(rows)), sizes)
        return owner, self.codes[np.arange(len(owner)) + np.repeat(self.starts[rows] - np.cumsum(sizes) + sizes, sizes)]


def numbered(*sides: pa.ListArray) -> tuple[list[Sets], int]:
    """The sets of each side with members numbered alike, and how many members there are."""
    flat = [side.flatten() for side in sides]
    encoded = pa.concat_arrays(flat).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy().astype(np.int64), np.cumsum([len(x) for x in flat])[:-1])
    return [Sets(side.value_lengths().to_numpy().astype(np.int64), part) for side, part in zip(sides, codes)], len(encoded.dictionary)


def shared_members(a: Sets, b: Sets, i: np.ndarray, j: np.ndarray, members: int) -> np.ndarray:
    """How many members set ``i`` of ``a`` and set ``j`` of ``b`` share, for each pair; ``i`` does not fall."""
    out = np.zeros(len(i), np.int64)
    most = max(1, PLACES // max(members, 1))
    table = np.zeros((min(most, len(np.unique(i))), members), bool)
    start = 0
    while start < len(i):
        some = i[start : start + PAIRS]
        row = np.cumsum(np.diff(some, prepend=some[0]) > 0)
        end = start + int(np.searchsorted(row, len(table)))
        row = row[: end - start]
        rows = some[np.flatnonzero(np.diff(row, prepend=-1))]
        held = a.members(rows)
        table[held] = True
        owner, codes = b.members(j[start:end])
        out[start:end] = np.bincount(owner[table[row[owner], codes]], minlength=end - start)
        table[held] = False
        start = end
    return out


def close_pairs(a: Sets, b: Sets, groups: list[tuple[slice, slice]], members: int, above: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of each group that the bound lets through, many at once; the first numbers do not fall."""
    a_prints, b_prints = prints([a, b], members)
    # A little loose, so that rounding never drops a pair.
    share = np.float32((1 - above) / (1 + above) + 1e-5)
    a_most, b_most = share * a.sizes.astype(np.float32), share * b.sizes.astype(np.float32)
    waiting, count = [], 0
    for some, others in groups:
        part = max(1, CELLS // (others.stop - others.start))
        for start in range(some.start, some.stop, part):
            rows = slice(start, min(some.stop, start + part))
            apart = sum(np.bitwise_count(x[rows, None] ^ y[others]) for x, y in zip(a_prints, b_prints))
            i, j = np.nonzero(np.subtract(apart, a_most[rows, None], dtype=np.float32) <= b_most[others])
            waiting.append((i + start, j + others.start))
            count += len(i)
            if count >= PAIRS:
                yield tuple(map(np.concatenate, zip(*waiting)))
                waiting, count = [], 0
    if waiting:
        yield tuple(map(np.concatenate, zip(*waiting)))


def settled(a: Sets, b: Sets, i: np.ndarray, j: np.ndarray, members: int, above: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Those pairs with a ratio over ``above``, and their ratios."""
    both = shared_members(a, b, i, j, members)
    ratio = (both / np.maximum(a.sizes[i] + b.sizes[j] - both, 1)).astype(np.float32)
    good = ratio.astype(np.float64) > above
    return i[good], j[good], ratio[good]


def alike_in_groups(left: pa.Table, right: pa.Table, a: str, b: str, above: float) -> pa.Table:
    """(a, b, similarity): texts of one group whose ``tokens`` have a Jaccard ratio over ``above``, as float32."""
    left, right = left.sort_by("group").combine_chunks(), right.sort_by("group").combine_chunks()
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))]
    if len(left) and len(right):
        (one, other), members = numbered(left["tokens"].chunk(0), right["tokens"].chunk(0))
        found += [settled(one, other, *pairs, members, above) for pairs in close_pairs(one, other, common_groups(left["group"], right["group"]), members, above)]
    i, j, ratio = map(np.concatenate, zip(*found))
    return pa.table({a: left[a].take(pa.array(i)), b: right[b].take(pa.array(j)), "similarity": ratio})

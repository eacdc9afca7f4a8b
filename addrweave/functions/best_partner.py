"""The most similar partner of each text within its group, by Indel ratio, for many groups side by side.

Characters that only one of two texts has bound their ratio from above. This bound takes a few operations on numbers
for each pair; texts are compared in order of falling bounds, and only while a bound can still reach the best ratio found.

Alike texts mostly stand side by side when a group is sorted. So each text first gets the closest of its neighbours as
its partner, which leaves few of the many pairs of a large group to look at.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ._ship import by_value
from .indel import lcs_lengths

by_value(__name__)

#: Pairs bounded at once, pairs scored at once, and places in the table of characters that scoring uses at most.
CELLS, PAIRS, PLACES = 1 << 17, 1 << 16, 1 << 23
#: 64-bit numbers that hold the characters of a text.
WORDS = 3
#: Pairs are scored by falling bounds, in these steps.
LEVELS = (95.0, 90.0, 85.0, 80.0, 75.0, 70.0, 60.0, 40.0, 0.0)


class Texts:
    """Texts as small numbers in one array, with the place where each starts."""

    def __init__(self, texts: list[str], codes: np.ndarray):
        self.texts, self.codes = texts, codes
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes


def coded(*sides: list[str]) -> tuple[list[Texts], int]:
    """The texts of each side with characters numbered alike, and how many there are."""
    points = np.frombuffer("".join(t for side in sides for t in side).encode("utf-32-le"), np.uint32)
    known = np.bincount(points) > 0
    codes = (np.cumsum(known) - 1)[points]
    ends = np.cumsum([sum(map(len, side)) for side in sides])
    return [Texts(side, part) for side, part in zip(sides, np.split(codes, ends[:-1]))], int(known.sum())


def prints(sides: list[Texts], characters: int) -> list[np.ndarray]:
    """For each text ``WORDS`` numbers, in which at most one bit changes when a character is put in or taken out.

    A character counts as another one each time it occurs again. The most frequent ones have bits of their own.
    """
    items = []
    for side in sides:
        owner = np.repeat(np.arange(len(side.sizes)), side.sizes)
        ordered = np.sort(owner * characters + side.codes)
        new = np.flatnonzero(np.diff(ordered, prepend=-1))
        again = np.arange(len(ordered)) - np.repeat(new, np.diff(new, append=len(ordered)))
        items.append((ordered // max(characters, 1), again * characters + ordered % max(characters, 1)))
    _, number, counts = np.unique(np.concatenate([item for _, item in items]), return_inverse=True, return_counts=True)
    place = np.empty(len(counts), np.int64)
    place[np.argsort(-counts, kind="stable")] = np.arange(len(counts)) % (64 * WORDS)
    bits = np.split(place[number], [len(items[0][0])])
    out = []
    for side, (owner, _), bit in zip(sides, items, bits):
        words = np.zeros((WORDS, len(side.sizes)), np.uint64)
        np.bitwise_xor.at(words, (bit // 64, owner), np.uint64(1) << (bit % 64).astype(np.uint64))
        out.append(words)
    return out


def common_lengths(a: Texts, b: Texts, i: np.ndarray, j: np.ndarray, characters: int) -> np.ndarray:
    """Length of the longest common subsequence of text ``i`` of ``a`` and text ``j`` of ``b``, for each pair."""
    rows, row = np.unique(i, return_inverse=True)
    if a.sizes[rows].max(initial=0) > 64 or len(rows) * characters > PLACES:
        return lcs_lengths([a.texts[x] for x in i], [b.texts[x] for x in j])
    # One bit for each place of a character in the first text.
    inside = np.arange(64) < a.sizes[rows, None]
    owner, at = np.nonzero(inside)
    where = np.zeros(len(rows) * characters, np.uint64)
    np.bitwise_or.at(where, owner * characters + a.codes[a.starts[rows][owner] + at], np.uint64(1) << at.astype(np.uint64))
    # Longest second texts first: those that have ended drop out at the end of the arrays.
    order = np.argsort(-b.sizes[j], kind="stable")
    sizes, starts, table = b.sizes[j][order], b.starts[j][order], row[order] * characters
    going = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")
    rest = np.full(len(i), ~np.uint64(0))
    for at, some in enumerate(going):
        left = rest[:some]
        hits = where.take(table[:some] + b.codes.take(starts[:some] + at))
        hits &= left
        rest[:some] = (left + hits) | (left - hits)
    size = a.sizes[i][order]
    own = np.where(size > 0, ~np.uint64(0) >> np.minimum(64 - size, 63).astype(np.uint64), np.uint64(0))
    out = np.empty(len(i), np.int64)
    out[order] = np.bitwise_count(~rest & own)
    return out


class Search:
    """Best partner of each text of ``a`` among those of ``b`` that it is compared with; ties go to the first of ``b``."""

    def __init__(self, a: list[str], b: list[str], least: float, itself: bool):
        (self.a, self.b), self.characters = coded(a, b)
        self.a_prints, self.b_prints = prints([self.a, self.b], self.characters)
        self.least, self.itself = least, itself
        self.ratio, self.partner = np.full(len(a), -1.0), np.full(len(a), -1)
        self.waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.pairs = 0

    def apart(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Least number of characters that only one text of each pair has."""
        return sum(np.bitwise_count(x[i] ^ y[j]).astype(np.int64) for x, y in zip(self.a_prints, self.b_prints))

    def begin(self, groups: list[tuple[slice, slice]]) -> None:
        """Compare each text with one neighbour in its group, the closest of those next to it in the order of texts read forwards or backwards."""
        if not groups:
            return
        own, others = np.full(len(self.a.sizes), -1), np.full(len(self.b.sizes), -2)
        for number, (rows, partners) in enumerate(groups):
            own[rows] = others[partners] = number
        texts, numbers = pa.array([*self.a.texts, *self.b.texts]), np.concatenate([own, others])
        least, partner = np.full(len(own), np.inf), np.full(len(own), -1)
        for read in (texts, pc.utf8_reverse(texts)):
            order = pc.sort_indices(pa.table({"group": numbers, "text": read}), sort_keys=[("group", "ascending"), ("text", "ascending")]).to_numpy()
            offered = order >= len(own)
            i, line, places = order[~offered], order[offered] - len(own), np.cumsum(offered)[~offered]
            for step in (-2, -1, 0, 1):
                j = line[np.clip(places + step, 0, len(line) - 1)]
                far = self.apart(i, j) / np.maximum(self.a.sizes[i] + self.b.sizes[j], 1)
                closer = (own[i] == others[j]) & (far < least[i]) & (self.itself | (far > 0))
                least[i[closer]], partner[i[closer]] = far[closer], j[closer]
        rows = np.flatnonzero(partner >= 0)
        for start in range(0, len(rows), PAIRS):
            self._score(rows[start : start + PAIRS], partner[rows[start : start + PAIRS]])

    def compare(self, a: slice, b: slice) -> None:
        """Every text of one range with every text of the other."""
        part = max(1, CELLS // (b.stop - b.start))
        for start in range(a.start, a.stop, part):
            some = slice(start, min(a.stop, start + part))
            # Share of the characters of two texts that may differ, if the pair is to reach the best ratio so far.
            share = 1 - np.maximum(self.ratio[some], self.least) / 100
            # It also bounds the size of the other text. One number of the prints rules out most pairs.
            most = np.where(share < 1, 2 * share * self.a.sizes[some] / np.maximum(1 - share, 1e-9) + 1e-3, 64)
            near = np.bitwise_count(self.a_prints[0][some, None] ^ self.b_prints[0][b]) <= np.minimum(most, 64).astype(np.uint8)[:, None]
            i, j = np.divmod(np.flatnonzero(near), b.stop - b.start)
            share, i, j = share[i], i + start, j + b.start
            apart = self.apart(i, j)
            good = apart <= share * (self.a.sizes[i] + self.b.sizes[j]) + 1e-3
            self.waiting.append((i[good], j[good], apart[good]))
            self.pairs += int(good.sum())
            if self.pairs >= 4 * PAIRS:
                self.settle()

    def settle(self) -> None:
        """Score the pairs that wait."""
        if not self.waiting:
            return
        i, j, apart = map(np.concatenate, zip(*self.waiting))
        self.waiting, self.pairs = [], 0
        bound = 100 - 100.0 * apart / np.maximum(self.a.sizes[i] + self.b.sizes[j], 1) + 1e-6
        above = np.inf
        for level in LEVELS:
            rows = np.flatnonzero((bound >= level) & (bound < above) & (bound >= self.ratio[i]))
            for start in range(0, len(rows), PAIRS):
                self._score(i[rows[start : start + PAIRS]], j[rows[start : start + PAIRS]])
            above = level

    def _score(self, i: np.ndarray, j: np.ndarray) -> None:
        total = self.a.sizes[i] + self.b.sizes[j]
        ratio = np.where(total > 0, 200.0 * common_lengths(self.a, self.b, i, j, self.characters) / np.maximum(total, 1), 100.0)
        good = (ratio >= self.least) & (ratio >= self.ratio[i])
        if not self.itself:
            good &= ratio < 100
        i, j, ratio = i[good], j[good], ratio[good]
        order = np.lexsort((j, -ratio, i))
        i, j, ratio = i[order], j[order], ratio[order]
        first = np.diff(i, prepend=-1) > 0
        i, j, ratio = i[first], j[first], ratio[first]
        better = (ratio > self.ratio[i]) | (j < self.partner[i])
        self.ratio[i[better]], self.partner[i[better]] = ratio[better], j[better]


def common_groups(left: pa.ChunkedArray, right: pa.ChunkedArray) -> list[tuple[slice, slice]]:
    """Where the rows of each group lie that both sides have; both are sorted."""
    groups = pa.chunked_array([*left.chunks, *right.chunks], left.type).combine_chunks().dictionary_encode()
    ranges = []
    for numbers in np.split(groups.indices.to_numpy(), [len(left)]):
        starts = np.flatnonzero(np.diff(numbers, prepend=-1))
        ranges.append(dict(zip(numbers[starts].tolist(), map(slice, starts.tolist(), [*starts[1:].tolist(), len(numbers)]))))
    return [(rows, ranges[1][group]) for group, rows in ranges[0].items() if group in ranges[1]]


def best_in_groups(asked: pa.Table, offered: pa.Table, least: float, itself: bool) -> pa.Table:
    """(n, address, rank, ratio): the best partner of each row of ``asked`` (n, group) in its group of ``offered`` (address, rank, group)."""
    asked = asked.sort_by("group")
    offered = offered.sort_by([("group", "ascending"), ("rank", "ascending"), ("address", "ascending")])
    search = Search(asked["n"].to_pylist(), offered["address"].to_pylist(), least, itself)
    groups = common_groups(asked["group"], offered["group"])
    search.begin(groups)
    for rows, others in groups:
        search.compare(rows, others)
    search.settle()
    found = np.flatnonzero(search.partner >= 0)
    partners = offered.take(search.partner[found])
    return pa.table({"n": asked["n"].take(found), "address": partners["address"], "rank": partners["rank"], "ratio": search.ratio[found]})

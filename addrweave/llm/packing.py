"""Packs examples into training sequences by vector bin packing.

A sequence has three limits at once: tokens, examples (its segments) and tokens that bear loss. The next
example of a sequence is the one that fits all three and whose needs, as a vector, have the largest dot
product with the room that is left, so examples heavy in what is still free go first. Where none fits,
one may be cut to fill the rest.

Each task packs the rows it reads, keeping only a bounded pool of examples to choose from; nothing is
shuffled. What is left at the end of a task is cut into sequences whose lengths are powers of two,
which training buckets by length, so they need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions._ship import by_value
from .streamed import map_rows, schema_of

by_value(__name__)

#: Pieces, and tokens in them, that a task chooses from; beyond either, it packs before it reads on.
POOL_PIECES, POOL_TOKENS = 2_000, 4_000_000


class Limits(NamedTuple):
    """Most tokens, segments and loss-bearing tokens of a sequence."""

    tokens: int
    segments: int
    loss: int


class Example(NamedTuple):
    """One example to pack; the last ``answer`` of its ids bear loss."""

    key: object
    ids: bytes
    answer: int


class Piece(NamedTuple):
    """``length`` ids of an example from ``start`` on."""

    example: Example
    start: int
    length: int

    def loss(self) -> int:
        """Loss-bearing tokens of the piece."""
        first = len(self.example.ids) // 4 - self.example.answer
        return max(0, self.start + self.length - max(self.start, first))


class Pool:
    """Pieces waiting for a sequence; ``cut``: whether one that would fit a sequence whole may be cut."""

    def __init__(self, limits: Limits, cut: bool):
        self.limits, self.cut = limits, cut
        self.pieces: list[Piece] = []
        self.needs = np.zeros((1024, 2))  # tokens and loss of each piece
        self.tokens = 0

    def _put(self, piece: Piece) -> None:
        if len(self.pieces) == len(self.needs):
            self.needs = np.vstack([self.needs, np.zeros_like(self.needs)])
        self.needs[len(self.pieces)] = piece.length, piece.loss()
        self.pieces.append(piece)
        self.tokens += piece.length

    def _take(self, at: int) -> Piece:
        piece, last = self.pieces[at], self.pieces.pop()
        if at < len(self.pieces):
            self.pieces[at] = last
            self.needs[at] = self.needs[len(self.pieces)]
        self.tokens -= piece.length
        return piece

    def add(self, example: Example) -> None:
        """Put in an example, cut where it exceeds a whole sequence."""
        start, size = 0, len(example.ids) // 4
        while start < size:
            # Up to the answer only tokens count, from there on loss as well.
            until_answer = max(0, size - example.answer - start)
            length = min(size - start, self.limits.tokens, until_answer + self.limits.loss)
            self._put(Piece(example, start, length))
            start += length

    def _next(self, tokens: int, loss: int) -> Piece | None:
        """The best piece for the room that is left, or the start of one if none fits whole."""
        needs = self.needs[: len(self.pieces)]
        # Every example is one segment, so segments add the same to each product and are left out of it.
        worth = needs @ (tokens / self.limits.tokens**2, loss / max(1, self.limits.loss) ** 2)
        worth[(needs[:, 0] > tokens) | (needs[:, 1] > loss)] = -1
        if worth[best := int(worth.argmax())] >= 0:
            return self._take(best)
        if not self.cut:
            return None
        heads = np.minimum(tokens, needs[:, 0] - needs[:, 1] + loss)
        length = int(heads[best := int(heads.argmax())])
        if not length:
            return None
        whole = self._take(best)
        self._put(whole._replace(start=whole.start + length, length=whole.length - length))
        return whole._replace(length=length)

    def sequence(self) -> list[Piece]:
        """Take out the pieces of one sequence, in order."""
        placed: list[Piece] = []
        tokens, segments, loss = self.limits
        while tokens and segments and self.pieces and (piece := self._next(tokens, loss)):
            placed.append(piece)
            tokens, segments, loss = tokens - piece.length, segments - 1, loss - piece.loss()
        if tokens and self.cut:
            # It can't be filled: what exceeds a power of two goes back.
            size = self.limits.tokens - tokens
            excess = size - (1 << size.bit_length() - 1)
            while excess:
                piece = placed.pop()
                keep = max(0, piece.length - excess)
                excess -= piece.length - keep
                self._put(piece._replace(start=piece.start + keep, length=piece.length - keep))
                if keep:
                    placed.append(piece._replace(length=keep))
        return placed


def packed(examples: DataFrame, limits: Limits, key: str = "doc_id", ids: str = "ids", answer: Column | None = None, cut: bool = True) -> DataFrame:
    """Pieces of all examples with their places: ``key``, start, length, ids, example_tokens, sequence_id, offset.

    ``ids``: packed 32-bit token ids of each example. ``answer``: how many of the last ids bear loss
    (default and null: all). ``cut``: whether examples that fit a sequence may be cut to fill another; longer ones always are.
    Examples without ids (null or empty) have no piece. Keys may be null or repeated, as each row is an
    example of its own. Sequences are filled in the order the table is read. Other columns are ignored.
    """
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    # Nothing here computes with the ids, which Spark would then compute twice where they come from a function.
    answer = F.lit(None) if answer is None else answer
    rows = examples.select(F.col(key).alias("key"), F.col(ids).alias("ids"), answer.cast("long").alias("answer"))

    def pack(rows: Iterator[tuple]) -> Iterator[tuple]:
        pool, numbers = Pool(limits, cut), count(TaskContext.get().partitionId() << 40)

        def sequences(pieces: int, tokens: int) -> Iterator[tuple]:
            """Pack until the pool is down to this size."""
            while len(pool.pieces) > pieces or pool.tokens > tokens:
                number, offset = next(numbers), 0
                for (key, ids, _), start, length in pool.sequence():
                    yield key, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, number, offset
                    offset += length

        for key, ids, answer in rows:
            size = len(ids or b"") // 4
            pool.add(Example(key, ids or b"", size if answer is None else min(max(0, answer), size)))
            if len(pool.pieces) > 2 * POOL_PIECES or pool.tokens > 2 * POOL_TOKENS:
                yield from sequences(POOL_PIECES, POOL_TOKENS)
        yield from sequences(0, 0)

    schema = schema_of(rows, "key", start="long", length="long", ids="binary", example_tokens="long", sequence_id="long", offset="long")
    return map_rows(rows, pack, schema).withColumnRenamed("key", key)

"""Log-probability of texts under a weighted backoff automaton that is trained here.

The chance of a word after a history mixes what followed that history with the chance after the next
shorter one: (n(history word) + SMOOTHING * shorter chance) / (n(history) + SMOOTHING). Every n-gram of the
training texts counts, however rare, so the counts grow with the corpus and are never in one place.

As an automaton: histories that occur in training are states. A state has an arc for each word that followed it, with
the log of that word's chance, and a failure arc to the next shorter history, with the log of the weight that the shorter one has
for words that never followed. One walk over a text from left to right carries the state and adds up what its arcs weigh.

Texts are dealt into blocks. Each block lists its n-grams once, as sorted codes cut into ranges;
each range adds up the counts of all blocks and answers every block with the totals of its own n-grams,
and with the number of words and tokens in the range. From these a block builds the part of the automaton that its texts can reach.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions._ship import by_value

by_value(__name__)

#: The token after the last word; no word can equal it.
END = b"\n"
ORDER, SMOOTHING = 3, 20.0
#: Characters of text in a block, on average.
BLOCK_CHARS = 8_000_000
#: Length of codes. An n-gram meets another one's code with a chance of about 1 in 4 million among ten billion n-grams.
BITS = 56


def tokens(text: str | None) -> list[bytes]:
    """Words in UTF-8 with A-Z in lower case, then the end token."""
    return [*(text or "").encode().lower().split(), END]


class _Codes(dict):
    """Code of each word, computed when it is first asked for; odd, while those of longer n-grams are even."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = int.from_bytes(blake2b(word, digest_size=BITS // 8).digest(), "little") | 1
        return code


def _longer(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Codes of n-grams from those of their history and last word."""
    code = history * np.uint64(0x9E3779B97F4A7C15) + word
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        code = (code ^ code >> np.uint64(31)) * np.uint64(factor)
    return (code ^ code >> np.uint64(31)) >> np.uint64(65 - BITS) << np.uint64(1)


def _grams(texts: pa.ChunkedArray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of each text, the place of each token in its text, and a row of codes for each length of n-gram.

    The codes stand where the n-gram ends. Where the text has too few tokens before, the shorter code stays.
    """
    codes = _Codes()
    words = [np.fromiter(map(codes.__getitem__, tokens(t.as_py())), np.uint64) for t in texts]
    sizes = np.array([len(w) for w in words])
    grams = np.tile(np.concatenate(words), (order, 1))
    place = np.arange(grams.shape[1]) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    for n in range(1, order):
        grams[n, 1:] = np.where(place[1:] >= n, _longer(grams[n - 1, :-1], grams[0, 1:]), grams[n - 1, 1:])
    return sizes, place, grams


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers as their first bytes, then their second ones and so on, compressed; their size stands in front."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = pa.decompress(packed[8:], size, "zstd", asbytes=True) if size else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, size // 8).T).view("<u8").ravel()


class _Automaton:
    """The states and arcs that the texts of a block can reach.

    An n-gram is the arc from the history before its last word, and the state that the walk is in after it. ``grams``: the number of the n-gram of each length that
    ends at each token; ``counts``: how often each n-gram occurs in the training texts; ``room``: what the counts of single words are divided by.
    """

    def __init__(self, grams: np.ndarray, place: np.ndarray, counts: np.ndarray, room: int):
        self.grams, self.known = grams, counts > 0
        self.failure = np.log10(SMOOTHING / (counts + SMOOTHING))
        chance = np.zeros(len(counts))
        chance[grams[0]] = (counts[grams[0]] + 1) / room
        for n in range(1, len(grams)):
            ends = np.flatnonzero(place >= n)
            history = counts[grams[n - 1, ends - 1]]
            chance[grams[n, ends]] = (counts[grams[n, ends]] + SMOOTHING * chance[grams[n - 1, ends]]) / (history + SMOOTHING)
        self.weight = np.log10(chance)

    def walk(self, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log-probability of each text, whose tokens start at ``first``; all texts take a step at a time."""
        order = np.argsort(-sizes, kind="stable")
        first, longest = first[order], len(self.grams) - 1
        walking = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")  # texts that have a token at each step
        total = np.zeros(len(sizes))
        depth = np.zeros(len(sizes), np.int64)  # words in the history that the state stands for
        for step, texts in enumerate(walking):
            token, now = first[:texts] + step, depth[:texts]
            arc = self.grams[now, token]
            while (stuck := np.flatnonzero((now > 0) & ~self.known[arc])).size:
                total[stuck] += self.failure[self.grams[now[stuck] - 1, token[stuck] - 1]]
                now[stuck] -= 1
                arc[stuck] = self.grams[now[stuck], token[stuck]]
            total[:texts] += self.weight[arc]
            # A word that training doesn't have leads back to the empty history.
            now[:] = np.where(self.known[arc], np.minimum(now + 1, longest), 0)
        out = np.empty(len(sizes))
        out[order] = total
        return out


def scored(docs: DataFrame, learnt: Column | None = None, key: str = "doc_id", text: str = "text",
           order: int = ORDER, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) of each row of ``docs``.

    The model is trained on the rows for which ``learnt`` holds, on all by default. ``score``: log10
    probability of the text and its end; ``base_score``: the same from single words with one added to each
    count; ``n_known``: tokens that the training texts have; ``train_tokens``: their number. Null, empty and
    blank texts consist of their end alone. Repeated rows stay; an empty table gives none.
    """
    taught = F.lit(True) if learnt is None else F.coalesce(learnt, F.lit(False))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), taught.alias("learnt"))
    parts = 1 + texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // block_chars
    # Codes are spread evenly, so as many ranges as blocks keep both at about the same size.
    starts = np.array([(i << BITS) // parts for i in range(parts)], np.uint64)
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(parts))).groupBy("block")

    def list_grams(group: pa.Table) -> pa.Table:
        sizes, place, grams = _grams(group["text"], order)
        counted = np.repeat(group["learnt"].to_numpy(), sizes) & (place >= np.arange(order)[:, None])
        codes, at = np.unique(grams, return_inverse=True)
        counts = np.bincount(at.ravel(), counted.ravel(), len(codes)).astype(np.uint64)
        # Ranges without an n-gram of this block are asked too, for their number of words.
        cuts = [*np.searchsorted(codes, starts).tolist(), len(codes)]
        rows = [(i, _packed(np.diff(codes[a:b], prepend=starts[i])), _packed(counts[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        ranges, steps, numbers = zip(*rows)
        return pa.table({"range": pa.array(ranges, pa.int64()), "block": pa.array([group["block"][0].as_py()] * len(rows), pa.int64()),
                         "steps": pa.array(steps, pa.binary()), "counts": pa.array(numbers, pa.binary())})

    def add_up(group: pa.Table) -> pa.Table:
        codes = [np.cumsum(_unpacked(s.as_py()), dtype=np.uint64) for s in group["steps"]]
        # Codes count from the start of their range here.
        known, at = np.unique(np.concatenate(codes) + starts[group["range"][0].as_py()], return_inverse=True)
        sums = np.bincount(at, np.concatenate([_unpacked(c.as_py()) for c in group["counts"]]), len(known))
        words = sums[known % 2 == 1]
        answers = np.split(sums[at], np.cumsum([len(c) for c in codes])[:-1])
        return pa.table({"block": group["block"], "range": group["range"], "counts": pa.array(map(_packed, answers), pa.binary()),
                         "words": pa.array(np.full(len(group), np.count_nonzero(words))), "tokens": pa.array(np.full(len(group), int(words.sum())))})

    def score_block(group: pa.Table, answers: pa.Table) -> pa.Table:
        sizes, place, grams = _grams(group["text"], order)
        grams = np.unique(grams, return_inverse=True)[1].reshape(grams.shape)
        counts = np.concatenate([_unpacked(c.as_py()) for c in answers.sort_by("range")["counts"]]).astype(np.float64)
        total = sum(answers["tokens"].to_pylist())
        room = total + sum(answers["words"].to_pylist()) + 1
        first = np.cumsum(sizes) - sizes
        words = counts[grams[0]]
        base, score = np.add.reduceat(np.log10((words + 1) / room), first), _Automaton(grams, place, counts, room).walk(first, sizes)
        return pa.table({"key": group["key"], "n_tokens": pa.array(sizes, pa.int64()), "n_known": pa.array(np.add.reduceat((words > 0).astype(np.int64), first)),
                         "train_tokens": pa.array(np.full(len(sizes), total), pa.int64()), "base_score": pa.array(base), "score": pa.array(score)})

    answers = (dealt.applyInArrow(list_grams, "range long, block long, steps binary, counts binary")
               .groupBy("range").applyInArrow(add_up, "block long, range long, counts binary, words long, tokens long"))
    return (dealt.cogroup(answers.groupBy("block"))
            .applyInArrow(score_block, "key long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
            .withColumnRenamed("key", key))


def held_out(key: str | Column, parts: int, part: int) -> Column:
    """Whether a row belongs to the ``part`` of ``parts`` kept from training, by CRC-32 of its key as text."""
    return F.crc32((F.col(key) if isinstance(key, str) else key).cast("string").cast("binary")) % parts == part

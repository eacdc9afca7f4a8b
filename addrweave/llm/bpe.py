"""Byte-pair encoding of whole texts with a public tokenizer file, and decoding back.

Merging follows a segment tree over the ranks of adjacent pairs. Each leaf holds the rank of the
pair that starts at its symbol, each inner node the smaller of its two children, so the root names
the leftmost pair of lowest rank. A merge changes three leaves and the paths above them; it ends
when no leaf holds a known pair. Many words of similar length are merged side by side, one tree
per row of an array; the few that take longest go on one by one.

Token ids travel as packed little-endian unsigned 32-bit integers in a binary column, the form in
which training jobs store them.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ..functions._ship import by_value

by_value(__name__)

NO_PAIR = np.int64(1) << 62
#: Words whose ids one Python worker remembers before it starts anew; bounds its memory.
REMEMBERED_WORDS = 400_000
#: Symbols merged side by side, and characters of text split into words at a time.
BATCH_SYMBOLS = 1 << 18
BATCH_CHARS = 2_000_000
#: With this many words left, or fewer, each is merged alone: calls on short arrays cost more than they do.
FEW_WORDS = 24
# White space as the tokenizer's patterns see it; str.split() also splits at the four separators.
UNICODE_WORD = re.compile("[^\t-\r \x85\xa0  -     　]+")
SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a tokenizer file: BPE with an end-of-word suffix over bytes."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.last = np.array([vocab[s + end] for s in symbols], np.int64)
        keys = np.array([vocab[a] << 20 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pairs, self.ranks = keys[order], order.astype(np.int64)
        self.made = np.array([vocab[a + b] for a, b in merges], np.int64)
        # The same as plain numbers, for words that are merged alone.
        self.rank_of, self.made_by = dict(zip(keys.tolist(), range(len(keys)))), self.made.tolist()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in (vocab | self.special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern).findall
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; NO_PAIR where they don't merge or one is missing."""
        key = left << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NO_PAIR)

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge every row of ``symbols`` (-1: none) to the end; removed symbols become -1."""
        rows, width = symbols.shape
        shift = width.bit_length() - 1
        # One column more, for the neighbour of the first and of the last symbol.
        symbols = np.hstack([symbols, np.full((rows, 1), -1)])
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (rows, 1))
        before = np.tile(np.arange(-1, width), (rows, 1))
        before[:, 0] = width
        tree = np.full((rows, 2 * width), NO_PAIR)

        def leaf(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(rank < NO_PAIR, rank << shift | at, NO_PAIR)

        tree[:, width:] = leaf(self._rank(symbols[:, :-1], symbols[:, 1:]), np.arange(width))
        for level in range(shift - 1, -1, -1):
            low, high = 1 << level, 2 << level
            tree[:, low:high] = np.minimum(tree[:, 2 * low : 2 * high : 2], tree[:, 2 * low + 1 : 2 * high : 2])
        row = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(row) > FEW_WORDS:
            root = tree[row, 1]
            at, made = root & (width - 1), self.made[root >> shift]
            gone = after[row, at]
            right, left = after[row, gone], before[row, at]
            symbols[row, at], symbols[row, gone] = made, -1
            after[row, at], before[row, right] = right, at
            tree[row, width + gone] = NO_PAIR
            tree[row, width + at] = leaf(self._rank(made, symbols[row, right]), at)
            first = left == width
            tree[row, width + np.where(first, at, left)] = np.where(
                first, tree[row, width + at], leaf(self._rank(symbols[row, left], made), left))
            for node in (width + gone, width + at, width + np.where(first, at, left)):
                for _ in range(shift):
                    node = node >> 1
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
            row = row[tree[row, 1] < NO_PAIR]
        for r in row:
            symbols[r] = self._merge_alone(*(a[r].tolist() for a in (symbols, before, after, tree)))
        return symbols[:, :-1]

    def _merge_alone(self, symbols: list[int], before: list[int], after: list[int], tree: list[int]) -> list[int]:
        """Go on with one row of ``_merge``, in plain integers, to its end."""
        width, none = len(symbols) - 1, int(NO_PAIR)
        shift = width.bit_length() - 1

        def put(at: int, left: int, right: int) -> None:
            """New pair at a leaf; the path above it changes as far as the smaller child does."""
            rank = self.rank_of.get(left << 20 | right) if left >= 0 and right >= 0 else None
            node, value = width + at, none if rank is None else rank << shift | at
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1]) if node > 1 else value
                node >>= 1

        while tree[1] < none:
            at, made = tree[1] & (width - 1), self.made_by[tree[1] >> shift]
            gone, left = after[at], before[at]
            right = after[gone]
            symbols[at], symbols[gone] = made, -1
            after[at], before[right] = right, at
            put(gone, -1, -1)
            put(at, made, symbols[right])
            if left != width:
                put(left, symbols[left], made)
        return symbols

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each piece of text between white space and punctuation."""
        out: list[bytes] = [b""] * len(pieces)
        sizes = np.array([len(p) for p in pieces])
        widths = np.maximum(4, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(int))
        for width in np.unique(widths):
            members = np.flatnonzero(widths == width)
            step = max(1, BATCH_SYMBOLS // int(width))
            for part in (members[i : i + step] for i in range(0, len(members), step)):
                size = sizes[part]
                column = np.arange(width)
                filled = column < size[:, None]
                symbols = np.full((len(part), width), -1, np.int64)
                raw = np.frombuffer(b"".join(pieces[i] for i in part), np.uint8)
                symbols[filled] = self.inner[raw]
                symbols[np.arange(len(part)), size - 1] = self.last[raw[np.cumsum(size) - 1]]
                merged = self._merge(symbols)
                kept = merged >= 0
                packed, ends = merged[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(1)) * 4
                for i, start, end in zip(part, [0, *ends[:-1]], ends):
                    out[i] = packed[start:end]
        return out

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of ``words`` and of the pieces they consist of."""
        mixed = {w: self.pieces(w) for w in words if not w.isalpha()}
        new = words.difference(mixed).union(*mixed.values()).difference(self.known)
        pieces = list(new)
        self.known.update(zip(pieces, self._encode_pieces([p.encode() for p in pieces])))
        self.known.update((w, b"".join(map(self.known.__getitem__, parts))) for w, parts in mixed.items())

    def _words(self, text: str) -> list[str]:
        """Normalised words between white space; special tokens stand alone."""
        if "<" in text and len(parts := self.special_pattern.split(text)) > 1:
            return [w for p in parts for w in ([p] if p in self.special else self._words(p))]
        if not text.isascii():
            # Each character is lower-cased by itself: a capital sigma has no special form at a word's end.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return UNICODE_WORD.findall(text) if any(s in text for s in SEPARATORS) else text.split()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Packed ids of each text; none for null."""
        texts = [t or "" for t in texts]
        start = 0
        while start < len(texts):
            end, chars = start, 0
            while end < len(texts) and (end == start or chars + len(texts[end]) <= BATCH_CHARS):
                chars += len(texts[end])
                end += 1
            split = [self._words(t) for t in texts[start:end]]
            if len(self.known) > REMEMBERED_WORDS:
                self.known = {}
            if not self.known:
                self.known = {t: i.to_bytes(4, "little") for t, i in self.special.items()}
            if new := set().union(*split).difference(self.known):
                self._learn(new)
            yield from (b"".join(map(self.known.__getitem__, words)) for words in split)
            start = end

    def decode(self, ids: bytes) -> str:
        """Token names joined by spaces: the decoding of a tokenizer file that names no decoder."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _tokenizer(shared: dict) -> WordBpe:
    """The tokenizer of this Python worker, which keeps it, and the words it knows, for later tasks."""
    if "tokenizer" not in shared:
        shared["tokenizer"] = WordBpe(shared["definition"])
    return shared["tokenizer"]


def _each(texts: pa.Array, rows: int = 500) -> Iterator[list]:
    """Values of an Arrow array, a few rows at a time, so that only these are Python objects."""
    for start in range(0, len(texts), rows):
        yield texts.slice(start, rows).to_pylist()


class Tokenizer:
    """Column functions for one tokenizer file.

    The driver reads the file and broadcasts it (its size is fixed), so executors need no copy.
    ``encode`` gives packed ids: empty for null, empty and blank texts. ``decode`` gives the text of
    packed ids: empty for null or none. ``digest`` encodes and decodes again and gives the number of ids
    and the SHA-256 of both forms, to compare stored ids with without storing them twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as f:
            shared = spark.sparkContext.broadcast({"definition": f.read()})

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            tokenizer = _tokenizer(shared.value)
            return pa.array([ids for part in _each(texts) for ids in tokenizer.encode(part)], pa.binary())

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            tokenizer = _tokenizer(shared.value)
            return pa.array([tokenizer.decode(i or b"") for part in _each(ids) for i in part], pa.string())

        @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
        def digest(texts: pa.Array) -> pa.Array:
            tokenizer, sha = _tokenizer(shared.value), lambda b: hashlib.sha256(b).hexdigest()
            rows = [(len(ids) // 4, sha(ids), sha(tokenizer.decode(ids).encode())) for part in _each(texts) for ids in tokenizer.encode(part)]
            counts, ids, decoded = zip(*rows) if rows else ((), (), ())
            return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                                              ["n_tokens", "ids_sha256", "decoded_sha256"])

        self.encode, self.decode, self.digest = encode, decode, digest

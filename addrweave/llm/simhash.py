"""Near-duplicate documents by SimHash fingerprints, found with BK-trees.

Equal fingerprints are joined first, so a text copied a million times counts once. The distinct
fingerprints are split into shards that can hold a whole link: of four 16-bit blocks, two fingerprints
with two different bits or fewer agree in two, so each goes to the six shards named by a pair of its
blocks. Each shard builds a BK-tree, whose children are keyed by their distance to the parent, and
follows only the edges within the radius. It returns one link per fingerprint at most, never all pairs.

A shard too large for one tree is dealt again by six of eight 8-bit blocks. Its members then differ
in the other 16 bits only, so it holds 65,536 fingerprints at most. Shard trees go where their
fingerprints are, not to every executor: together they are as large as the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions._ship import by_value
from ..operators.components import connected_components
from ..sources.tables import materialize

by_value(__name__)

BITS = 64
#: Seed of the hash of a shingle.
SEED = 42
#: Shingles counted at a time, which bounds the memory that a very long text takes.
BLOCK_SHINGLES = 200_000
#: Fingerprints in one tree; a larger shard is dealt again by more bits.
TREE_LIMIT = 4_000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of ``text``: a bit is set if over half of their hashes set it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, shingles, BLOCK_SHINGLES):
        part = words[start : min(start + BLOCK_SHINGLES, shingles) + shingle - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED)), np.uint64)
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of each text as a long; 0 for null, empty and blank texts."""

    @F.pandas_udf("long")
    def each(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return each(text)


class BkTree:
    """Integers by Hamming distance."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int, radius: int) -> list[int]:
        """Places of the values within ``radius`` of ``value``, which then joins the tree."""
        near, todo, place = [], [0] if self.values else [], len(self.values)
        while todo:
            node = todo.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                near.append(node)
            children = self.children[node]
            todo += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
        node = 0
        while self.values:
            distance = (self.values[node] ^ value).bit_count()
            if distance not in self.children[node]:
                self.children[node][distance] = place
                break
            node = self.children[node][distance]
        self.values.append(value)
        self.children.append({})
        return near


def _links(values: list[int], nodes: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that hold together what lies within ``radius``: fewer than there are nodes."""
    tree, root = BkTree(), list(range(len(values)))
    for place, value in enumerate(values):
        for near in tree.add(value & (1 << BITS) - 1, radius):
            while root[near] != near:
                root[near] = near = root[root[near]]
            if near != place:
                root[near] = place
                yield nodes[near], nodes[place]


def _search(shards: Iterator[pa.RecordBatch], radius: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) within each shard; of a shard above ``limit`` its members instead, as (node, value, dealt)."""

    def batch(links: list[tuple[int, int]], large: bool) -> pa.RecordBatch:
        a, b = zip(*links) if links else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array([large] * len(a), pa.bool_())], ["a", "b", "large"])

    key, nodes, values, large = None, [], [], False
    for shard in shards:
        keys = shard["key"].to_numpy(zero_copy_only=False)
        node, value = shard["node"].to_pylist(), shard["value"].to_pylist()
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        found: list[tuple[int, int]] = []
        for start, end in zip(starts, starts[1:]):
            if start == end:
                continue
            if keys[start] != key:
                if len(nodes) > 1:
                    found += _links(values, nodes, radius)
                key, nodes, values, large = keys[start], [], [], False
            nodes, values = nodes + node[start:end], values + value[start:end]
            if large or len(nodes) > limit:
                yield batch(list(zip(nodes, values)), True)
                nodes, values, large = [], [], True
        yield batch(found, False)
    yield batch(list(_links(values, nodes, radius)) if len(nodes) > 1 else [], False)


def _deal(members: DataFrame, blocks: int, differing: int) -> DataFrame:
    """Each fingerprint once for every choice of blocks that a link may leave equal."""
    width = BITS // blocks
    masks = [sum(((1 << width) - 1) << width * i for i in kept) for kept in combinations(range(blocks), blocks - differing)]
    signed = [m - (1 << BITS) if m >> BITS - 1 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("value").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    return members.select(F.explode(keys).alias("key"), "node", "value")


def near_links(members: DataFrame, radius: int = 2, limit: int = TREE_LIMIT) -> DataFrame:
    """Links (a, b) that join all ``members`` (node, value; values distinct) within ``radius`` <= 2 bits."""
    if radius > 2:
        raise ValueError("the shards hold links of two bits at most")

    def search(dealt: DataFrame, most: int) -> DataFrame:
        return (dealt.repartition("key").sortWithinPartitions("key")
                .mapInArrow(lambda shards: _search(shards, radius, most), "a long, b long, large boolean"))

    first = materialize(search(_deal(members, 4, 2), limit), "links")
    large = first.where("large").select(F.col("a").alias("node"), F.col("b").alias("value")).distinct()
    # A shard that agrees in 48 bits has 2 ** 16 members at most.
    return first.where("not large").union(search(_deal(large, 8, 2), 1 << 16)).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """(key, fingerprint, component_id) of each row of ``docs``; ``key`` is a long.

    ``fingerprint`` has 16 hexadecimal digits. Documents whose fingerprints differ in ``radius`` bits
    or fewer are linked; ``component_id`` is the smallest key reachable over links, its own included.
    Null, empty and blank texts have fingerprint zero and are linked like any other. Repeated rows
    stay repeated; an empty table gives an empty result; other columns are not read.
    """
    marked = materialize(docs.select(F.col(key).alias("node"), fingerprints(F.col(text), shingle).alias("value")), "fingerprints")
    distinct = materialize(marked.groupBy("value").agg(F.min("node").alias("node")), "fingerprints")
    components = connected_components(near_links(distinct, radius))
    named = distinct.join(components, "node", "left").select("value", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "value").select(
        F.col("node").alias(key), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")

"""Tree of the prefixes that conversations share.

Conversations are sorted by their turns, so those that share a prefix lie side by side, and the prefix is as
long as the least number of turns that neighbours among them have in common. A sparse table answers such
range minima at once. With it each prefix finds the first and the last conversation that has it by
binary search, on its own; counts over its members are differences of running sums.

The sorted order is cut into blocks, so a prefix that a third of all conversations share is spread over many. Each
block also sees the neighbour before and after it. Prefixes that reach over an edge give part of their counts in each
block and are put together afterwards: no more than a block's first and last conversation have turns.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions._ship import by_value
from ..sources.tables import materialize, shuffle_partitions
from .text import text_of, word_count

by_value(__name__)

#: Hexadecimal digits that stand for a turn in the path of a conversation.
DIGITS = 32


def _minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry i of level k is the least of the 2**k values from i on."""
    table = [values]
    while len(table[-1]) > 1 << len(table) - 1:
        step = 1 << len(table) - 1
        table.append(np.minimum(table[-1][:-step], table[-1][step:]))
    return table


def _least(table: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Least value from each ``first`` to each ``last``."""
    out = np.empty(len(first), table[0].dtype)
    level = np.frexp(last - first + 1)[1] - 1
    for k in np.unique(level):
        at = level == k
        out[at] = np.minimum(table[k][first[at]], table[k][last[at] - (1 << k) + 1])
    return out


def last_with(shared: list[np.ndarray], row: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Last row in a run from ``row`` on whose neighbours share ``depth`` turns or more."""
    last = row.copy()
    for k in reversed(range(len(shared))):
        at = np.flatnonzero(last + 1 < len(shared[k]))
        at = at[shared[k][last[at] + 1] >= depth[at]]
        last[at] += 1 << k
    return last


def first_with(shared: list[np.ndarray], row: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """First row in a run up to ``row`` whose neighbours share ``depth`` turns or more."""
    first = row.copy()
    for k in reversed(range(len(shared))):
        at = np.flatnonzero(first - (1 << k) >= 0)
        at = at[shared[k][first[at] - (1 << k) + 1] >= depth[at]]
        first[at] -= 1 << k
    return first


def _shared_turns(one: str, other: str) -> int:
    """Turns that two paths begin with alike."""
    if other.startswith(one):
        return len(one) // DIGITS
    low, high = 0, min(len(one), len(other)) // DIGITS
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if one[low * DIGITS : middle * DIGITS] == other[low * DIGITS : middle * DIGITS] else (low, middle - 1)
    return low


def _prefix_ids(path: str, depth: int) -> list[str]:
    """Id of each prefix of ``path`` of ``depth`` turns at most."""
    digest, ids = sha256(), []
    for d in range(depth + 1):
        ids.append(f"{d}:{digest.hexdigest()}")
        digest.update(path[d * DIGITS : (d + 1) * DIGITS].encode())
    return ids


PART = ("block long, open string, conv long, depth long, parent long, open_parent string, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends array<long>")


def _block_nodes(block: pa.Table) -> pa.Table:
    """Prefixes of the conversations of one block, or their shares in it."""
    block = block.sort_by([("path", "ascending"), ("conv", "ascending")])
    paths, kind = block["path"].to_pylist(), block["place"].to_numpy()
    before, after = bool(kind[0] < 0), bool(kind[-1] > 0)
    own = slice(int(before), len(paths) - after)
    conv = block["conv"].to_numpy()[own]
    n = len(conv)
    # shared[i]: turns that row i has in common with the one before; -1 where there is none, as even the root is new there.
    edges = [_shared_turns(a, b) for a, b in zip(paths, paths[1:])]
    shared = np.array(([] if before else [-1]) + edges + ([] if after else [-1]), np.int64)
    paths = paths[own]
    turns = np.array([len(p) // DIGITS for p in paths], np.int64)
    # words[starts[i] + d]: words in the first d turns of row i.
    starts = np.concatenate([[0], np.cumsum(turns + 1)])
    words = np.zeros(starts[-1], np.int64)
    lists = block["words"].combine_chunks().slice(own.start, n)
    words[np.delete(np.arange(starts[-1]), starts[:-1])] = lists.flatten().to_numpy()
    words = np.cumsum(words)
    words -= np.repeat(words[starts[:-1]], turns + 1)
    total = words[starts[1:] - 1]

    def sums(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(values)])

    # New prefixes of each row, and those that the block's first row shares with the one before.
    fresh = turns - np.maximum(shared[:n], -1)
    fresh[0] = turns[0] + 1
    row = np.repeat(np.arange(n), fresh)
    depth = np.arange(len(row)) - np.repeat(sums(fresh)[:-1], fresh) + np.repeat(turns - fresh + 1, fresh)
    table = _minima(shared[:n])
    last = last_with(table, row, depth)
    continued = (row == 0) & (depth <= shared[0])
    reaches = continued | ((last == n - 1) & (depth <= shared[n]))

    # A row ends in a leaf unless the next one has all its turns; equal rows count once.
    leaves = sums(shared[1:] < turns)
    new_words = total - words[starts[:-1] + np.maximum(shared[:n], 0)]
    above = np.maximum(depth - 1, 0)
    members = last - row + 1
    all_words = sums(total)[last + 1] - sums(total)[row] - members * words[starts[row] + above]
    first_words = total[row] - words[starts[row] + np.maximum(above, shared[row])]
    distinct_words = first_words + sums(new_words)[last + 1] - sums(new_words)[row + 1]

    # Nodes are ordered by row and depth, so the parent is found by its first row and depth.
    order = row * (turns.max() + 1) + depth
    child = np.flatnonzero(depth > 0)
    parent = np.searchsorted(order, first_with(table, row[child], depth[child] - 1) * (turns.max() + 1) + depth[child] - 1)
    children = np.bincount(parent[~continued[child]], minlength=len(row))
    least = _least(_minima(conv), row, last)

    ids: dict[int, list[str]] = {r: _prefix_ids(paths[r], turns[r]) for r in {0, n - 1}}
    open_ids = np.full(len(row), None, object)
    for at in np.flatnonzero(reaches):
        open_ids[at] = ids[0 if row[at] == 0 else n - 1][depth[at]]
    parents, open_parents = np.full(len(row), None, object), np.full(len(row), None, object)
    open_parents[child] = open_ids[parent]
    known = child[~reaches[parent]]
    parents[known] = least[parent[~reaches[parent]]]
    # Conversations that end with a prefix come first among its members and are equal.
    equal = np.flatnonzero((shared[1:n] != turns[1:]) | (turns[1:] != turns[:-1]))
    last_equal = np.append(equal, n - 1)[np.searchsorted(equal, np.arange(n))]
    ending = np.where(turns[row] == depth, last_equal[row] - row + 1, 0)
    ends = pa.ListArray.from_arrays(pa.array(sums(ending), pa.int32()),
                                    pa.array(conv[np.repeat(row, ending) + np.arange(ending.sum()) - np.repeat(sums(ending)[:-1], ending)], pa.int64()))
    return pa.table({
        "block": np.full(len(row), block["block"][0].as_py()), "open": pa.array(open_ids, pa.string()), "conv": least, "depth": depth,
        "parent": pa.array(parents, pa.int64()), "open_parent": pa.array(open_parents, pa.string()), "n_convs": members,
        "n_children": children, "n_leaves": leaves[last + 1] - leaves[row], "saved_tokens": all_words - distinct_words, "ends": ends})


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct prefix: ``key``, depth, parent, n_convs, n_children, n_leaves, saved_tokens, ends.

    A prefix is named by the smallest key (a long) of its conversations and its number of turns; ``parent``: the smallest key of the prefix
    one turn shorter, null for the empty one. ``n_convs``: conversations that begin with it, ``ends``: those that are equal to it.
    ``n_leaves``: prefixes below it, or itself, that none continues. ``saved_tokens``: words that needn't be read again where the
    conversations below share turns. Turns are ordered by number (nulls first), then by role and text digest; a null role or text is
    empty. ``conversations`` has further keys, so that those without turns count. Rows with a null key are left out,
    other columns are ignored. An empty table gives an empty tree.

    A task holds the 32 digits and the word count of each turn of its conversations, never their texts.
    """
    role, text = text_of(role), text_of(text)
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256), 1, DIGITS)
    items = turns.select(F.col(key).cast("long").alias("conv"), F.struct(F.col(turn).alias("turn"), role.alias("role"), digest.alias("digest"),
                                                                         word_count(text).alias("words")).alias("item"))
    if conversations is not None:
        items = items.unionByName(conversations.select(F.col(key).cast("long").alias("conv")), allowMissingColumns=True)
    ordered = items.where("conv is not null").groupBy("conv").agg(F.array_sort(F.collect_list("item")).alias("items"))
    paths = ordered.select("conv", F.array_join("items.digest", "").alias("path"), F.col("items.words").alias("words"))
    # The key is part of the order, so equal conversations can lie in several blocks.
    blocks = paths.repartitionByRange(shuffle_partitions(turns.sparkSession), "path", "conv").withColumn("block", F.spark_partition_id().cast("long"))
    blocks = materialize(blocks, "conversation_blocks")
    edge = F.struct("path", "conv", "words")
    # One row per block.
    edges = blocks.groupBy("block").agg(F.min(edge).alias("first"), F.max(edge).alias("last"))
    following = Window.orderBy("block")
    edges = edges.select("block", F.lag("last").over(following).alias("before"), F.lead("first").over(following).alias("after"))
    neighbours = edges.select("block", F.explode(F.array(F.struct(F.lit(-1).alias("place"), F.col("before").alias("row")),
                                                         F.struct(F.lit(1).alias("place"), F.col("after").alias("row")))).alias("next"))
    neighbours = neighbours.where("next.row is not null")
    rows = blocks.withColumn("place", F.lit(0)).unionByName(neighbours.select("block", "next.place", "next.row.*"))
    parts = materialize(rows.groupBy("block").applyInArrow(_block_nodes, PART), "prefix_parts")

    whole = parts.where("open is null").select("conv", "depth", "parent", "open_parent", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends")
    totals = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    joined = materialize(parts.where("open is not null").groupBy("open").agg(
        F.min("conv").alias("conv"), F.first("depth").alias("depth"), F.first("open_parent").alias("open_parent"), *totals,
        F.flatten(F.array_sort(F.collect_list(F.struct("block", "ends")))["ends"]).alias("ends")), "prefixes_over_edges")
    nodes = whole.unionByName(joined.drop("open"), allowMissingColumns=True)
    above = joined.select(F.col("open").alias("open_parent"), F.col("conv").alias("found"))
    return (nodes.join(above, "open_parent", "left")
            .select(F.col("conv").alias(key), "depth", F.coalesce("parent", "found").alias("parent"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"))

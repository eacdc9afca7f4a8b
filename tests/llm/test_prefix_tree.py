"""Tree of shared prefixes against a plain trie. All turns here are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from addrweave.llm.prefix_tree import prefix_tree


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The same rows from a dictionary of all prefixes."""
    members = defaultdict(list)
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    below = defaultdict(set)
    for prefix in members:
        for depth in range(len(prefix) + 1):
            below[prefix[:depth]].add(prefix)
    rows = set()
    for prefix, convs in members.items():
        children = [p for p in below[prefix] if len(p) == len(prefix) + 1]
        leaves = sum(len(below[p]) == 1 for p in below[prefix])
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below[prefix] if p)
        ends = tuple(c for c in convs if tuple(conversations[c]) == prefix)
        rows.add((convs[0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(convs), len(children), leaves, saved, ends))
    return rows


def tree(spark, conversations):
    rows = [(c, i, r, t, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    keys = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_tree(turns, keys).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    return {(*tuple(r)[:-1], tuple(r.ends)) for r in found}


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_equals_a_plain_trie(spark, partitions):
    draw = random.Random(partitions)
    texts = ["", "one", "two words", "and three words"]
    conversations = {c: [(draw.choice("ua"), draw.choice(texts)) for _ in range(draw.choice([0, 1, 2, 2, 3, 6]))] for c in draw.sample(range(900), 150)}
    # A third are equal, a third begin with the same turns.
    same = [("u", "hello there"), ("a", "good day")]
    conversations |= {c: same for c in range(1000, 1080)} | {c: same + [("u", str(c))] for c in range(2000, 2080)}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert tree(spark, conversations) == plain_tree(conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_odd_rows(spark):
    assert tree(spark, {4: [], 2: []}) == {(2, 0, None, 2, 0, 1, 0, (2, 4))}
    rows = spark.createDataFrame([(None, 0, "u", "lost"), (3, 1, None, "b"), (3, None, "u", None)], "conv_id long, turn long, role string, text string")
    assert sorted((r.conv_id, r.depth, r.parent, r.n_leaves) for r in prefix_tree(rows).collect()) == [(3, 0, None, 1), (3, 1, 3, 1), (3, 2, 3, 1)]
    assert prefix_tree(rows.limit(0)).count() == 0

"""Alike texts of a block, found within tasks, equal those of comparing all pairs."""

from __future__ import annotations

import random

import bruteforce as bf
import pyarrow as pa
import pytest

from addrweave.functions.alike import alike_in_groups
from addrweave.operators import candidates

# Made up for the test: units of few streets, texts without a trigram and an empty one.
RANDOM = random.Random(4)
TEXTS = sorted({f"2 {RANDOM.choice(('FENDEN', 'FENDER', 'ÑANDÚ'))} {RANDOM.choice(('ST', 'AVE'))} APT {RANDOM.randrange(400)}" for _ in range(180)} | {"", "--", "."})


@pytest.mark.parametrize("rows", [20, 500])
def test_alike_texts_equal_all_pairs(spark, monkeypatch, rows):
    monkeypatch.setattr(candidates, "GROUP_ROWS", rows)
    block = {t: t[:4] for t in TEXTS}
    left = spark.createDataFrame(list(block.items()), "a string, block string")
    found = candidates.alike_in_blocks(left, left.withColumnRenamed("a", "b"), 0.6, "a", "b").collect()
    want = {(a, b): s for a in TEXTS for b in TEXTS if block[a] == block[b] and (s := bf.similarity(a, b)) > 0.6}
    assert len(want) > len(TEXTS) and len(found) == len(want) and {(r.a, r.b): r.similarity for r in found} == want


def test_pairs_are_compared_where_the_texts_are(spark):
    """No join forms the pairs of a block, as their number grows with its square."""
    left = spark.createDataFrame([(t, "one") for t in TEXTS], "a string, block string")
    plan = candidates.alike_in_blocks(left, left.withColumnRenamed("a", "b"), 0.99, "a", "b")._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "a_set" not in plan


def test_a_side_may_be_empty():
    texts = pa.table({"a": ["2 FENDEN ST"], "tokens": [["  f", " fe"]], "group": ["g"]})
    assert alike_in_groups(texts, texts.slice(0, 0).rename_columns(["b", "tokens", "group"]), "a", "b", 0.5).num_rows == 0

"""Similar texts by rare trigrams, and the text functions in SQL, against plain Python. All texts here are made up for the tests."""

from __future__ import annotations

import json
import random

import bruteforce as bf
import numpy as np
import pytest
from pyspark.sql import functions as F
from addrweave.functions.phonetic import soundex_full
from addrweave.functions.trigram import similarity, trigram_set, word_similarity
from addrweave.operators.candidates import alike_in_blocks
from addrweave.operators.set_join import similar_sets


@pytest.mark.parametrize("least", [0.35, 0.6, 0.7, 1.0])
def test_similar_sets_are_all_pairs(spark, least):
    draw = random.Random(4)
    words = ["12", "MARLOW", "MARLOWE", "ST", "APT", "3B", "HARBOR", "", "N", "é"]
    texts = sorted({" ".join(draw.choices(words, k=draw.randint(0, 5))) for _ in range(160)})
    a, b = texts[::2], texts[1::2] + texts[:20]
    left, right = (spark.createDataFrame([(t, t[:1]) for t in x], f"{n} string, first string").withColumn("tokens", trigram_set(F.col(n)))
                   for n, x in (("a", a), ("b", b)))
    want = {(x, y): s for x in a for y in set(b) if (s := bf.similarity(x, y)) >= np.float32(least)}
    found = similar_sets(left, right.distinct(), least).collect()
    assert len(found) == len(want) and {(r.a, r.b): r.similarity for r in found} == want
    grouped = similar_sets(left, right.distinct(), least, group="first").collect()
    assert sorted((r.a, r.b) for r in grouped) == sorted(p for p in want if p[0][:1] == p[1][:1])


@pytest.mark.parametrize("crowded", [0, 2, 1000])
def test_crowded_blocks_give_the_same_pairs(spark, crowded):
    texts = [f"{n} {street} ST APT {u}" for n in (1, 2) for street in ("MARLOW", "HARBOR") for u in range(12)] + ["", "1 MARLOW"]
    left, right = (spark.createDataFrame([(t, t[:3]) for t in texts], f"{n} string, block string") for n in "ab")
    found = alike_in_blocks(left, right, 0.7, "a", "b", crowded).collect()
    want = {(x, y): s for x in texts for y in texts if x[:3] == y[:3] and float(s := bf.similarity(x, y)) > 0.7}
    assert len(found) == len(want) and {(r.a, r.b): r.similarity for r in found} == want

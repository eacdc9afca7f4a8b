"""Best partners by falling ratios equal those of scoring all pairs."""

from __future__ import annotations

import random

import bruteforce as bf
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from addrweave.functions import best_partner
from addrweave.operators.partners import best_partners, may_reach, with_char_print


@pytest.mark.parametrize("itself", [True, False])
def test_best_partners_equal_all_pairs(spark, itself):
    rnd = random.Random(5)
    texts = sorted({"".join(rnd.choice("AB1 é") for _ in range(rnd.randrange(1, 14))) for _ in range(150)})
    keys = {t: {f"k{len(t) % 2}", f"l{t[0]}"} for t in texts}
    rows = spark.createDataFrame([(t, k) for t in texts for k in keys[t]], "n string, key string")
    offered = rows.withColumnRenamed("n", "address").selectExpr("key", "address", "address as rank")
    want = {}
    for a in texts:
        near = [(-bf.indel_ratio(a, b), b) for b in texts if keys[a] & keys[b] and (itself or a != b)]
        if near and -min(near)[0] >= 70:
            want[a] = min(near)[1]
    assert {r.n: r.address for r in best_partners(rows, offered, 70.0, itself=itself).collect()} == want


def test_filter_keeps_near_texts_and_few_others(spark):
    rnd = random.Random(8)
    word = lambda: "".join(rnd.choice("ABDEFGHILMNORSTUVWY") for _ in range(rnd.randrange(5, 9)))
    texts = sorted({f"{rnd.randrange(2, 9)} {word()} {word()} ST APT {rnd.randrange(1, 40)}" for _ in range(150)})
    texts += [t[:6] + t[8:] for t in texts[:50]]  # made up for the test: misspelt addresses
    rows = spark.createDataFrame([(t,) for t in texts], "n string")
    asked = with_char_print(rows, "n", "_n_print").withColumn("_n_size", F.length("n"))
    offered = with_char_print(rows.withColumnRenamed("n", "address"), "address", "_a_print").withColumn("_a_size", F.length("address"))
    kept = {tuple(r) for r in asked.crossJoin(offered).where(may_reach(80.0)).select("n", "address").collect()}
    near = {(a, b) for a in texts for b in texts if bf.indel_ratio(a, b) >= 80}
    assert near <= kept and len(kept) < len(texts) ** 2 / 10


@pytest.mark.parametrize("itself", [True, False])
def test_large_keys_are_compared_in_parts(spark, itself):
    rnd = random.Random(3)
    # Made up for the test: addresses with misspelt copies, some over 64 characters, and an empty one.
    texts = {f"{rnd.randrange(2, 9)} {''.join(rnd.choice('ABDELNORSTé') for _ in range(9))} ST" for _ in range(120)}
    texts = sorted(texts | {t[:5] + t[6:] for t in list(texts)[:60]} | {t * 6 for t in list(texts)[:9]} | {""})
    rows = spark.createDataFrame([(t, k) for t in texts for k in ("a", "b")], "n string, key string")
    offered = rows.selectExpr("key", "n as address", "length(n) as rank")
    want = {}
    for a in texts:
        near = [(-bf.indel_ratio(a, b), len(b), b) for b in texts if itself or a != b]
        if -min(near)[0] >= 70:
            want[a] = min(near)[2]
    found = best_partners(rows, offered, 70.0, itself=itself, rows=50)
    assert len(want) > 100 and {r.n: r.address for r in found.collect()} == want


def test_only_pairs_that_can_still_win_are_scored(monkeypatch):
    scored, lengths = [], best_partner.common_lengths
    monkeypatch.setattr(best_partner, "common_lengths", lambda a, b, i, j, *rest: scored.extend(b.texts[x] for x in j) or lengths(a, b, i, j, *rest))
    search = best_partner.Search(["10 OAK AVE"], ["10 ASH AVE", "10 ELM AVE", "10 FIR AVE", "12 OAK AVE"], 70.0, True)
    search.compare(slice(0, 1), slice(0, 4))
    search.settle()
    assert search.partner.tolist() == [3] and search.ratio.tolist() == [90.0]
    assert scored == ["12 OAK AVE"]


def grouped(texts: list[str], column: str, groups: list[str], **more: list[str]) -> pa.Table:
    return pa.table({column: pa.chunked_array([texts]), **{k: pa.chunked_array([v]) for k, v in more.items()}, "group": pa.chunked_array([groups])})


def test_texts_with_a_close_neighbour_leave_few_pairs_to_look_at(monkeypatch):
    rnd = random.Random(11)
    streets = sorted({"".join(rnd.choice("AEIO" if at % 2 else "LMNRST") for at in range(8)) for _ in range(100)})
    texts = [f"21 {street} ST APT {unit}" for street in streets for unit in "ABCD"]
    looked_at, settle = [], best_partner.Search.settle
    monkeypatch.setattr(best_partner.Search, "settle", lambda search: looked_at.append(search.pairs) or settle(search))
    group = ["2"] * len(texts)
    found = best_partner.best_in_groups(grouped(texts, "n", group), grouped(texts, "address", group, rank=texts), 70.0, False)
    # By their characters alone, nine in ten pairs could reach a ratio of 70.
    assert sum(looked_at) < len(texts) ** 2 / 20
    assert dict(zip(found["n"].to_pylist(), found["address"].to_pylist())) == {t: min(o for o in texts if o[:-1] == t[:-1] and o != t) for t in texts}


@pytest.mark.parametrize("least", [0.0, 70.0, 100.0])
def test_partners_of_empty_and_repeated_texts(least):
    texts = ["", "A", "AB", "BA", "AB", "é 1", "AB AB AB"]
    groups = ["x", "x", "x", "x", "x", "y", "y"]
    found = best_partner.best_in_groups(grouped(texts, "n", groups), grouped(texts, "address", groups, rank=texts), least, False)
    want = []
    for text, group in zip(texts, groups):
        near = [(-bf.indel_ratio(text, o), o) for o, g in zip(texts, groups) if g == group and o != text]
        want += [(text, min(near)[1])] if -min(near)[0] >= least else []
    assert sorted(zip(found["n"].to_pylist(), found["address"].to_pylist())) == sorted(want)

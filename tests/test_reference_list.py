"""Near duplicates, their clusters and soundex neighbours of the canonical list, against all-pairs checks."""

from __future__ import annotations

import os

import bruteforce as bf
import pyarrow.parquet as pq
import pytest
from addrweave.plans import reference_list as C


def texts_of(sf_dir, non_empty=False):
    rows = pq.read_table(os.path.join(sf_dir, "canonical_address.parquet"), columns=["address"]).to_pylist()
    t = {r["address"] for r in rows if r["address"] is not None}
    return sorted(x for x in t if x != "") if non_empty else sorted(t)


@pytest.fixture(params=["small", "odd"])
def sf_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def near_pairs(texts):
    by_block = {}
    for t in texts:
        by_block.setdefault(t[:10], []).append(t)
    out = {}
    for group in by_block.values():
        for i, a in enumerate(group):
            for b in group[i + 1:]:
                a2, b2 = min(a, b), max(a, b)
                s = bf.similarity(a2, b2)
                if s > 0.7:
                    out[(a2, b2)] = (s, bf.word_similarity(a2, b2))
    return out


def test_near_duplicates(spark, sf_dir):
    want = near_pairs(texts_of(sf_dir))
    got = {(r.address_a, r.address_b): (r.similarity, r.word_similarity)
           for r in C.canonical_near_duplicates(spark, sf_dir).collect()}
    assert got == want


def test_clusters_are_connected_components(spark, sf_dir):
    pairs = near_pairs(texts_of(sf_dir))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for t in parent:
        members.setdefault(find(t), []).append(t)
    want = {t: (min(m), len(m)) for m in members.values() for t in m}
    got = {r.address: (r.cluster_id, r.cluster_size) for r in C.canonical_address_clusters(spark, sf_dir).collect()}
    assert got == want


def test_soundex_similar(spark, small_dir):
    texts = texts_of(small_dir, non_empty=True)
    keyed = {}
    for t in texts:
        keyed.setdefault(bf.soundex_full(t), []).append(t)
    want = {}
    for key, group in keyed.items():
        for a in group:
            best = None
            for b in group:
                if b == a:
                    continue
                r = bf.indel_ratio(a, b)
                if r >= 70 and (best is None or (r, _neg(b)) > (best[0], _neg(best[1]))):
                    best = (r, b)
            if best:
                want[a] = (key, best[1], best[0])
    got = {r.address: (r.soundex_key, r.best_match, r.ratio)
           for r in C.soundex_similar_addresses(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    for a, (k, b, r) in want.items():
        assert got[a][:2] == (k, b)
        assert got[a][2] == pytest.approx(r)


def _neg(s: str):
    """Sort key that orders texts in reverse binary order (so max picks the smallest text)."""
    return tuple(-ord(c) for c in s) + (1,)

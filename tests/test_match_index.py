"""The stored match index: its rows, updates, and lookups that read it. All changed addresses here are made up for the tests."""

from __future__ import annotations

import bruteforce as bf
import pytest
from addrweave.plans.matching import canonical
from addrweave.plans.reference_list import build_match_index


def rows(table):
    return {(r.address, r.address_id, r.block_key, tuple(r.trigrams), r.soundex_key, r.metaphone_key) for r in table.collect()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_index_rows(spark, which, request):
    tables = request.getfixturevalue(f"{which}_dir")
    ids: dict[str, int] = {}
    for r in canonical(spark, tables).where("address <> ''").collect():
        ids[r.address] = min(r.address_id, ids.get(r.address, r.address_id))
    found = build_match_index(spark, tables)
    assert found.columns == ["address", "address_id", "block_key", "trigrams", "soundex_key", "metaphone_key"]
    got = found.drop("metaphone_key").collect()
    assert {tuple(r[:3]) + (tuple(r.trigrams), r.soundex_key) for r in got} == {
        (a, i, a[:10], tuple(sorted(set(bf.trigrams(a)), key=str.encode)), bf.soundex_full(a)) for a, i in ids.items()}
    assert len(got) == len(ids)

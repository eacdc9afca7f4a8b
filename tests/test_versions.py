"""Version table of listings against a plain loop, landing files in any order; and tables stored in buckets."""

from __future__ import annotations

import math
import os

import pytest
from addrweave.plans import listings as L
from addrweave.schema import LISTING_NAMES
from addrweave.sources.tables import POS


def plain_versions(listings, landed) -> list[tuple]:
    """The same by one loop over all records in order."""
    clean = lambda r: tuple(None if isinstance(r[c], float) and math.isnan(r[c]) else r[c] for c in LISTING_NAMES)
    records = {}
    for r in sorted(listings, key=lambda r: r[POS]):
        if r.id is not None:
            records.setdefault(r.id, [(None, None, clean(r))])
    for r in sorted(landed, key=lambda r: (r.landed_at, r.source_file, r[POS])):
        if r.id is not None:
            records.setdefault(r.id, []).append((r.source_file, r.landed_at, clean(r)))
    out = []
    for i, rows in records.items():
        kept = [r for n, r in enumerate(rows) if n == 0 or rows[n - 1][2] != r[2]]
        ends = [r[1] for r in kept[1:]] + [None]
        out += [(i, n, file, start, end, *(row[LISTING_NAMES.index(c)] for c in ("status", "price", "address_line_1")))
                for n, ((file, start, row), end) in enumerate(zip(kept, ends), 1)]
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_equal_a_plain_loop(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    want = plain_versions(L.raw_listings(spark, tables).collect(), L.raw_delta(spark, tables).collect())
    assert sorted(map(tuple, L.listing_versions(spark, tables).collect()), key=str) == sorted(want, key=str)

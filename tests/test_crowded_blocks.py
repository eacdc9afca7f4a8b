"""Jobs give the same rows where blocks count as crowded, so that candidates are found by rare trigrams."""

from __future__ import annotations

from functools import partial

import pytest

from addrweave.operators import match
from addrweave.operators.candidates import alike_in_blocks
from addrweave.plans import listings, matching

JOBS = [matching.match_fuzzy, matching.fuzzy_margin_report, listings.lookup_batch]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_crowded_blocks_change_no_result(spark, small_dir, monkeypatch, job):
    want = sorted(map(repr, job(spark, small_dir).collect()))
    monkeypatch.setattr(match, "alike_in_blocks", partial(alike_in_blocks, crowded=0))
    assert want and sorted(map(repr, job(spark, small_dir).collect())) == want

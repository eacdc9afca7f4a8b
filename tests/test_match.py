"""Matching tiers and the waterfall, checked against the all-pairs Python version."""

from __future__ import annotations

from functools import partial

import bruteforce as bf
import pytest
from pyspark.sql import functions as F

from addrweave.functions.phonetic import metaphone
from addrweave.operators import match
from addrweave.operators.candidates import CROWDED, alike_in_blocks
from addrweave.operators.match import BATCH, LOOKUP, match_fuzzy
from addrweave.operators.parse import parse_listings
from addrweave.operators.waterfall import attach_matches, distinct_keys, match_keys, run_waterfall
from addrweave.schema import CANONICAL_SCHEMA, FUZZY, LISTING_SCHEMA
from addrweave.sources.tables import read_parquet, table_path

CANON = "address_id bigint, address string, metaphone_key string, soundex_key string"


def metaphones(spark, texts):
    """Metaphone key of each text."""
    rows = spark.createDataFrame([(t,) for t in {t for t in texts if t is not None}], "t string")
    return {r.t: r.k for r in rows.select("t", metaphone(F.col("t")).alias("k")).collect()}


def keyed(rows, keys):
    """Canonical rows with the keys a fill would compute (kept when already present)."""
    out = []
    for aid, addr, mk, sk in rows:
        if addr is not None:
            mk = mk if mk is not None else keys[addr]
            sk = sk if sk is not None else bf.soundex_full(addr)
        out.append((aid, addr, mk, sk))
    return out


def spark_tiers(spark, texts, canonical_rows, profile=BATCH):
    keys = spark.createDataFrame([(t,) for t in texts], "n string")
    can = spark.createDataFrame(canonical_rows, CANON)
    got = match_keys(keys, can, profile).all().collect()
    return {r.n: (r.matched_address_id, r.match_type, r.confidence_score) for r in got}


def expected(spark, texts, canonical_rows, **kw):
    keys = metaphones(spark, [*texts, *(r[1] for r in canonical_rows)])
    want = bf.waterfall(texts, keyed(canonical_rows, keys), keys.get, **kw)
    return {k: v for k, v in want.items() if v is not None}


def test_built_rows_with_ties_and_dirt(spark):
    # Made-up addresses for the test, with planted duplicates, blanks and case differences.
    canonical_rows = [
        (5, "12 N MARLOW ST APT 3B", None, None),
        (3, "12 N MARLOW ST APT 3B", None, None),       # same text, lower id wins
        (7, "12 N MARLOW ST APT 4C", None, None),
        (9, None, None, None),                          # no address: never a candidate
        (11, "679 LORIMER ST APT 1", None, None),
        (12, "679 Lorimer St", None, None),             # mixed case: exact compares as stored
        (13, "100 KESTREL HARBOR AVE ", None, None),    # trailing space
        (14, "", None, None),
        (15, "88 PEÑA AVE", None, None),
        (16, "88 PENA AVE", None, None),
    ]
    texts = ["12 N MARLOW ST APT 3B", "679 LORIMER ST", "679 LORIMER ST APT 1", "100 KESTREL HARBOR AVE",
             "12 N MARLOW ST APT 9Z", "88 PEÑA AVE", "MARLOWE STREET", "ZZZ", "679 Lorimer St"]
    got = spark_tiers(spark, texts, canonical_rows)
    assert got == expected(spark, texts, canonical_rows)
    assert got["12 N MARLOW ST APT 3B"] == (3, "exact", 1.0)
    assert got["679 LORIMER ST"][1] == "fuzzy_prefix_block"
    assert got["679 LORIMER ST"][2] == 0.8571428656578064


def test_lookup_profile_is_looser(spark):
    canonical_rows = [(1, "12 MARLOW ST APT 1", None, None), (2, "40 QUINCY AVE", None, None)]
    texts = ["12 MARLOW ST APT 1 REAR BLDG", "40 QUINCY AVE"]
    batch = spark_tiers(spark, texts, canonical_rows, BATCH)
    lookup = spark_tiers(spark, texts, canonical_rows, LOOKUP)
    assert batch == expected(spark, texts, canonical_rows)
    assert set(lookup) >= set(batch)
    for n, (_, kind, conf) in lookup.items():
        if kind == "fuzzy_prefix_block":
            assert conf == round(conf, 2)


@pytest.fixture(scope="module")
def small_tables(spark, small_dir):
    can = read_parquet(spark, table_path(small_dir, "canonical_address"), CANONICAL_SCHEMA)
    lst = read_parquet(spark, table_path(small_dir, "listing"), LISTING_SCHEMA)
    return can, lst


def test_tiers_equal_all_pairs_on_whole_small_tables(spark, small_tables):
    can, lst = small_tables
    parsed = parse_listings(lst)
    texts = [r.n for r in distinct_keys(parsed).collect()]
    canonical_rows = [tuple(r) for r in can.select("address_id", "address", "metaphone_key", "soundex_key").collect()]
    got = spark_tiers(spark, texts, canonical_rows)
    want = expected(spark, texts, canonical_rows)
    assert got == want
    assert {v[1] for v in got.values()} == {"exact", "fuzzy_prefix_block", "phonetic"}


def test_every_listing_gets_exactly_one_outcome(spark, small_tables):
    can, lst = small_tables
    parsed = parse_listings(lst)
    result = run_waterfall(parsed, can)
    assert result.count() == parsed.count()
    bad = result.where(F.col("matched_address_id").isNull() == F.col("unmatch_reason").isNull()).count()
    assert bad == 0
    reasons = {r[0] for r in result.select("unmatch_reason").distinct().collect()}
    assert reasons <= {None, "empty address", "no exact match found", "no phonetic match found"}
    fuzzy_low = result.where((F.col("match_type") == "fuzzy_prefix_block") & (F.col("confidence_score") < 0.7))
    assert fuzzy_low.count() == 0


def test_attach_keeps_rows_without_text(spark):
    parsed = spark.createDataFrame([("a", "", "empty address"), ("b", "", None), ("c", "X", None)],
                                   "id string, normalized_address string, parse_reason string")
    matches = spark.createDataFrame([], "n string, matched_address_id bigint, matched_address string, "
                                        "match_type string, confidence_score double")
    out = {r.id: r.unmatch_reason for r in attach_matches(parsed, matches).collect()}
    assert out == {"a": "empty address", "b": "no exact match found", "c": "no phonetic match found"}


def test_fuzzy_close_calls_against_all_pairs(spark, small_tables):
    from addrweave.operators.review import fuzzy_close_calls
    can, lst = small_tables
    texts = [r.n for r in distinct_keys(parse_listings(lst)).collect()]
    rows = [tuple(r) for r in can.select("address_id", "address").collect()]
    lowest = {}
    for aid, addr in rows:
        if addr is not None and (addr not in lowest or aid < lowest[addr]):
            lowest[addr] = aid
    rest = [t for t in texts if t not in lowest]
    want = {}
    for n in rest:
        scored = []
        for addr, aid in lowest.items():
            if addr[:10] == n[:10] and bf.similarity(n, addr) > 0.7:
                scored.append((bf.f32(bf.similarity(n, addr) + bf.word_similarity(n, addr)) / 2, -aid, addr))
        scored.sort(reverse=True)
        if len(scored) >= 2 and scored[0][0] >= 0.7 and scored[0][0] - scored[1][0] <= 0.02 + 1e-12:
            want[n] = (-scored[0][1], -scored[1][1])
    keys = spark.createDataFrame([(t,) for t in rest], "n string")
    got = {r.n: (r.best_address_id, r.runner_up_address_id) for r in fuzzy_close_calls(keys, can).collect()}
    assert got == want


@pytest.mark.parametrize("crowded", [1000, CROWDED])
def test_fuzzy_matches_in_a_block_of_over_a_thousand_addresses(spark, monkeypatch, crowded):
    # Made-up building with so many units that, with the lower limit, candidates are found by rare trigrams.
    monkeypatch.setattr(match, "alike_in_blocks", partial(alike_in_blocks, crowded=crowded))
    units = [f"{floor}{letter}" for floor in range(100, 155) for letter in "ABCDEFGHIJKLMNOPQRST"]
    canonical_rows = [(i, f"100 MARLOW HARBOR AVE APT {u}", None, None) for i, u in enumerate(units)]
    texts = ["100 MARLOW HARBER AVE APT 123C", "100 MARLOW HARBOR AV APT 154T", "100 MARLOW"]
    got = match_fuzzy(spark.createDataFrame([(t,) for t in texts], "n string"), spark.createDataFrame(canonical_rows, CANON)).collect()
    want = {t: m for t, m in expected(spark, texts, canonical_rows).items() if m[1] == FUZZY}
    assert len(canonical_rows) > 1000 and len(want) == 2
    assert {r.n: (r.matched_address_id, r.match_type, r.confidence_score) for r in got} == want

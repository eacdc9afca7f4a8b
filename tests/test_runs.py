"""Whole-run jobs: the laws that tie them to one full waterfall run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from addrweave.plans import listings as L
from addrweave.plans import matching as M
from addrweave.plans import reference_list as C
from addrweave.plans import streams as S

RESULT = ["id", "normalized_address", "matched_address_id", "match_type", "confidence_score", "unmatch_reason"]


def as_set(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def full_run(spark, small_dir):
    return as_set(M.run_match_waterfall(spark, small_dir), RESULT)


def test_final_output_and_reports_agree(spark, small_dir, full_run):
    final = M.final_match_output(spark, small_dir)
    assert final.columns == ["transaction_id", "matched_address_id", "confidence_score", "match_type"]
    assert sorted((r[0], r[2], r[4], r[3]) for r in full_run) == sorted(tuple(r) for r in final.collect())
    unmatched = M.unmatched_report_job(spark, small_dir)
    assert unmatched.count() == sum(1 for r in full_run if r[2] is None)
    summary = M.match_summary_job(spark, small_dir).collect()
    assert sum(r.rows for r in summary) == len(full_run)
    assert {r.listings for r in summary} == {len(full_run)}
    assert {r.remaining for r in summary} == {sum(1 for r in full_run if r[2] is None)}


def test_tier_jobs_partition_the_matches(spark, small_dir, full_run):
    cols = ["id", "matched_address_id", "match_type", "confidence_score"]
    tiers = as_set(M.match_exact(spark, small_dir), cols) + as_set(M.match_fuzzy(spark, small_dir), cols) + \
        as_set(M.match_phonetic(spark, small_dir), cols)
    assert sorted(tiers) == sorted((r[0], r[2], r[3], r[4]) for r in full_run if r[2] is not None)


def test_resumed_run_equals_one_full_run(spark, small_dir, full_run):
    assert as_set(L.resume_match_run(spark, small_dir), RESULT) == full_run


def test_incremental_parse_equals_full_parse(spark, small_dir):
    cols = ["id", "parsed_street_number", "parsed_pre_directional", "parsed_street_name", "parsed_street_suffix",
            "parsed_unit", "normalized_address"]
    assert as_set(L.incremental_parse(spark, small_dir), cols) == as_set(M.parse_listings(spark, small_dir), cols)


def test_merge_keeps_earlier_results(spark, small_dir, full_run):
    merged = as_set(L.merge_delta_matches(spark, small_dir), RESULT)
    ids = {r[0] for r in full_run}
    assert [r for r in merged if r[0] in ids] == full_run
    new = [r for r in merged if r[0] not in ids]
    assert len(new) == len({r[0] for r in new})
    streamed = as_set(S.stream_match_landings(spark, small_dir), RESULT)
    assert streamed == new


def test_analytics_over_the_result(spark, small_dir, full_run):
    matched = [r for r in full_run if r[2] is not None]
    linked = L.most_linked_canonical_addresses(spark, small_dir).collect()
    assert sum(r.listings for r in linked) == len(matched)
    assert sorted(r["rank"] for r in linked) == list(range(1, len(linked) + 1))
    by_rank = sorted(linked, key=lambda r: r["rank"])
    assert all((a.listings, -a.address_id) >= (b.listings, -b.address_id) for a, b in zip(by_rank, by_rank[1:]))
    rates = L.match_rate_by_city(spark, small_dir).collect()
    assert sum(r.listings for r in rates) == len(full_run)
    for r in rates:
        assert r.exact_share + r.fuzzy_share + r.phonetic_share + r.unmatched_share == pytest.approx(1.0)
    q = L.confidence_quantiles(spark, small_dir).collect()
    fuzzy = [r.value for r in q if r.match_type == "fuzzy_prefix_block"]
    assert fuzzy == sorted(fuzzy) and min(fuzzy) >= 0.7


def test_keys_fill_and_profiles(spark, small_dir):
    keyed = M.fill_phonetic_keys_job(spark, small_dir)
    with_addr = keyed.where(F.col("address").isNotNull())
    assert with_addr.where(F.col("metaphone_key").isNull() | F.col("soundex_key").isNull()).count() == 0
    sx = {r.address_id: r.soundex_key for r in C.soundex_full_keys(spark, small_dir).collect()}
    assert all(sx[r.address_id] == r.soundex_key for r in with_addr.collect())
    meta = C.metaphone_block_profile(spark, small_dir).collect()
    assert sum(r.share for r in meta) == pytest.approx(1.0)


def test_lookup_profile_comparison_only_reports_batch_misses(spark, small_dir, full_run):
    extra = L.lookup_profile_comparison(spark, small_dir).collect()
    by_id = {r[0]: r for r in full_run}
    for r in extra:
        assert by_id[r.id][3] in (None, "phonetic")
        assert r.lookup_confidence >= 0.7


def test_lookup_status_windows_match_answers(spark, small_dir):
    answers = L.lookup_batch(spark, small_dir)
    total = sum(r.answers for r in S.lookup_status_by_window(spark, small_dir).collect())
    assert total == answers.count()
    statuses = {r.status_code for r in answers.select("status_code").distinct().collect()}
    assert statuses <= {200, 400, 404}


def test_parsed_export_round_trips(spark, small_dir):
    cols = ["id", "raw_address", "parsed_street_number", "parsed_pre_directional", "parsed_street_name",
            "parsed_street_suffix", "parsed_unit", "normalized_address"]
    exported = as_set(M.export_parsed_listings(spark, small_dir), cols)
    assert exported == as_set(M.parse_listings(spark, small_dir), cols)


def test_landing_match_rates_add_up(spark, small_dir):
    rates = {r.source_file: r for r in L.landing_match_rates(spark, small_dir).collect()}
    audit = {r.source_file: r.applied for r in L.landing_file_audit(spark, small_dir).collect()}
    assert {f: r.applied for f, r in rates.items()} == {f: n for f, n in audit.items() if n}
    for r in rates.values():
        assert r.applied == (r.exact + r.fuzzy + r.phonetic + r.empty_address + r.no_exact_match
                             + r.no_phonetic_match)


def test_simulated_run_covers_every_copied_id(spark, small_dir):
    copies = L.replicate_listings(spark, small_dir)
    distinct_ids = copies.select("id").distinct().count()
    out = L.simulated_full_run(spark, small_dir)
    assert out.count() == distinct_ids
    assert out.select("transaction_id").distinct().count() == distinct_ids

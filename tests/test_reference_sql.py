"""Jobs whose result plain SQL states, compared row for row with that SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from addrweave.plans import listings as L
from addrweave.plans import matching as M
from addrweave.plans import reference_list as C
from addrweave.plans import streams as S

TABLES = ("canonical_address", "listing", "listing_delta", "lookup_request")

CASES = {
    "load_canonical_addresses": (M.load_canonical_addresses, C.LOADED_CANONICAL_ADDRESSES_SQL),
    "canonical_block_profile": (C.canonical_block_profile, C.CANONICAL_BLOCK_PROFILE_SQL),
    "canonical_duplicate_addresses": (C.canonical_duplicate_addresses, C.CANONICAL_DUPLICATE_ADDRESSES_SQL),
    "canonical_page": (C.canonical_page, C.FIRST_CANONICAL_PAGE_SQL),
    "canonical_phonetic_key_coverage": (C.canonical_phonetic_key_coverage, C.PHONETIC_KEY_COVERAGE_SQL),
    "canonical_unit_validity": (C.canonical_unit_validity, C.CANONICAL_UNIT_VALIDITY_SQL),
    "soundex_full_keys": (C.soundex_full_keys, C.SOUNDEX_FULL_KEYS_SQL),
    "canonical_soundex_block_profile": (C.canonical_soundex_block_profile, C.SOUNDEX_BLOCK_PROFILE_SQL),
    "top_listing_addresses": (L.top_listing_addresses, L.TOP_LISTING_ADDRESSES_SQL),
    "listing_date_audit": (L.listing_date_audit, L.LISTING_DATE_AUDIT_SQL),
    "evolve_listing_schema": (L.evolve_listing_schema, L.EVOLVED_LISTINGS_SQL),
    "reset_match_state": (L.reset_match_state, L.RESET_LISTINGS_SQL),
    "validate_lookup_requests": (L.validate_lookup_requests, L.VALIDATED_LOOKUP_REQUESTS_SQL),
    "approx_distinct_addresses_per_zip": (L.approx_distinct_addresses_per_zip, L.DISTINCT_ADDRESSES_PER_ZIP_SQL),
    "heavy_hitter_addresses": (L.heavy_hitter_addresses, L.HEAVY_HITTER_ADDRESSES_SQL),
    "dedupe_lookup_requests": (S.dedupe_lookup_requests, S.DEDUPED_LOOKUP_REQUESTS_SQL),
    "lookup_requests_by_window": (S.lookup_requests_by_window, S.REQUESTS_BY_WINDOW_SQL),
}


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def duck_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    rel = con.sql(sql)
    return rel.columns, rows_of(rel.fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_equals_reference_sql(spark, name, which, request):
    sf_dir = request.getfixturevalue(f"{which}_dir")
    job, sql = CASES[name]
    df = job(spark, sf_dir)
    cols, want = duck_rows(sf_dir, sql)
    assert df.columns == cols
    got = rows_of(df.collect())
    assert len(got) == len(want)
    assert got == want

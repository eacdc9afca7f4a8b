"""Jobs that depend on input order, checked against plain pandas over the same files read in order."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from addrweave.operators.order import position_within, running_max_before
from addrweave.plans import listings as L
from addrweave.plans import matching as M
from addrweave.plans import reference_list as C
from addrweave.plans import streams as S
from addrweave.schema import LISTING_NAMES

RAW_COLS = ["id", "status", "price", "address_line_1", "address_line_2", "updated_at"]


def frame(sf_dir, name):
    return pd.read_parquet(os.path.join(sf_dir, f"{name}.parquet"))


def rows_in_order(sf_dir, name) -> list[dict]:
    """Rows as dicts in file order."""
    import pyarrow.parquet as pq
    return pq.read_table(os.path.join(sf_dir, f"{name}.parquet")).to_pylist()


def same(a, b) -> bool:
    """Equality where null and NaN both mean a missing value."""
    return clean(a) == clean(b)


def clean(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def records(df: pd.DataFrame, cols):
    return sorted((tuple(clean(x) for x in r) for r in df[cols].itertuples(index=False)), key=repr)


def spark_records(sdf, cols):
    return sorted((tuple(clean(x) for x in r) for r in sdf.select(*cols).collect()), key=repr)


@pytest.fixture(params=["small", "odd"])
def sf_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_report_address_text(spark, sf_dir):
    lst = frame(sf_dir, "listing")

    def part(v, sep):
        return sep + v if v is not None and v == v and v != "" else ""
    want = []
    for i, r in enumerate(lst.itertuples(index=False)):
        l1 = r.address_line_1 if r.address_line_1 is not None else ""
        text = l1 + part(r.address_line_2, " ") + part(r.city, ", ") + part(r.state, ", ") + part(r.zip_code, " ")
        want.append((i + 1, r.id, text.strip(" ")))
    got = [tuple(r) for r in L.report_address_text(spark, sf_dir).orderBy("row_no").collect()]
    assert got == want


def test_listing_id_conflicts(spark, sf_dir):
    want = {}
    for i, row in enumerate(rows_in_order(sf_dir, "listing")):
        r = tuple(row[c] for c in LISTING_NAMES)
        if r[0] is None:
            continue
        e = want.setdefault(r[0], {"rows": 0, "versions": [], "first": i + 1})
        e["rows"] += 1
        if not any(all(same(a, b) for a, b in zip(v, r)) for v in e["versions"]):
            e["versions"].append(r)
    want = sorted((k, e["rows"], len(e["versions"]), e["first"]) for k, e in want.items() if e["rows"] >= 2)
    got = sorted(tuple(r) for r in L.listing_id_conflicts(spark, sf_dir).collect())
    assert got == want


def test_validate_listings(spark, sf_dir):
    from addrweave.schema import LISTING_TEXT_BOUNDS
    lst = frame(sf_dir, "listing")
    seen = set()
    want = []
    for i, r in enumerate(lst.to_dict("records")):
        reason = None
        if r["id"] is None:
            reason = "null id"
        elif r["id"] in seen:
            reason = "duplicate id"
        else:
            p = r["price"]
            if p == p and p is not None and round(abs(p) * 100) / 100 >= 1e13:
                reason = "price out of range"
            else:
                for col, bound in LISTING_TEXT_BOUNDS:
                    if r[col] is not None and len(r[col]) > bound:
                        reason = f"too long: {col}"
                        break
        if r["id"] is not None:
            seen.add(r["id"])
        want.append((i + 1, r["id"], reason))
    got = [tuple(r) for r in M.validate_listings(spark, sf_dir).orderBy("row_no").collect()]
    assert got == want


def test_load_listings_keeps_first_row_per_id(spark, sf_dir):
    lst = frame(sf_dir, "listing")
    first = lst[lst["id"].notna()].drop_duplicates("id", keep="first")
    got = M.load_listings(spark, sf_dir)
    assert got.count() == len(first)
    want = records(first, ["id", "address_line_1", "status"])
    assert spark_records(got, ["id", "address_line_1", "status"]) == want


def expected_after_delta(sf_dir):
    lst = frame(sf_dir, "listing")
    base = lst[lst["id"].notna()].drop_duplicates("id", keep="first").assign(origin="listing")
    d = frame(sf_dir, "listing_delta")
    d = d.assign(_pos=range(len(d))).sort_values(["source_file", "_pos"], kind="stable")
    d = d[d["id"].notna() & ~d["id"].isin(set(base["id"]))].drop_duplicates("id", keep="first")
    d = d.assign(origin=d["source_file"])
    cols = ["id", "origin", *RAW_COLS[1:]]
    return records(pd.concat([base[cols], d[cols]]), cols)


def test_load_listing_delta(spark, sf_dir):
    cols = ["id", "origin", *RAW_COLS[1:]]
    assert spark_records(L.load_listing_delta(spark, sf_dir), cols) == expected_after_delta(sf_dir)


def test_stream_listing_landings_equals_batch(spark, sf_dir):
    cols = ["id", "origin", *RAW_COLS[1:]]
    assert spark_records(S.stream_listing_landings(spark, sf_dir), cols) == expected_after_delta(sf_dir)


def test_landing_file_audit(spark, sf_dir):
    lst = frame(sf_dir, "listing")
    existing = set(lst["id"].dropna())
    d = frame(sf_dir, "listing_delta")
    d = d.assign(_pos=range(len(d))).sort_values(["source_file", "_pos"], kind="stable")
    seen = set()
    out = {}
    newest_before_file = None
    for f, g in d.groupby("source_file", sort=True):
        e = {"rows": 0, "applied": 0, "existing": 0, "repeat": 0, "null_id": 0, "late": 0}
        for r in g.itertuples(index=False):
            e["rows"] += 1
            if r.id is None:
                e["null_id"] += 1
            elif r.id in existing:
                e["existing"] += 1
            elif r.id in seen:
                e["repeat"] += 1
            else:
                e["applied"] += 1
            if r.id is not None:
                seen.add(r.id)
            if newest_before_file is not None and r.landed_at < newest_before_file:
                e["late"] += 1
        mx = g["landed_at"].max()
        newest_before_file = mx if newest_before_file is None else max(newest_before_file, mx)
        out[f] = (f, e["rows"], e["applied"], e["existing"], e["repeat"], e["null_id"], e["late"],
                  g["landed_at"].min().to_pydatetime(), mx.to_pydatetime())
    got = sorted(tuple(r) for r in L.landing_file_audit(spark, sf_dir).collect())
    assert got == sorted(out.values())


def test_delta_changed_listings(spark, sf_dir):
    kept = {}
    for r in rows_in_order(sf_dir, "listing"):
        if r["id"] is not None and r["id"] not in kept:
            kept[r["id"]] = r
    by_file: dict[str, list[dict]] = {}
    for r in rows_in_order(sf_dir, "listing_delta"):
        by_file.setdefault(r["source_file"], []).append(r)
    want = []
    for f, g in sorted(by_file.items()):
        for k, r in enumerate(g):
            if r["id"] is None or r["id"] not in kept:
                continue
            changed = [c for c in LISTING_NAMES if c != "id" and not same(r[c], kept[r["id"]][c])]
            if changed:
                want.append((r["id"], f, k + 1, ",".join(changed)))
    got = sorted(tuple(r) for r in L.delta_changed_listings(spark, sf_dir).collect())
    assert got == sorted(want)


def test_late_lookup_requests(spark, sf_dir):
    req = frame(sf_dir, "lookup_request")
    want = []
    newest = None
    for i, r in enumerate(req.itertuples(index=False)):
        if newest is not None and r.received_at < newest:
            want.append((i + 1, r.request_id, (newest - r.received_at).total_seconds()))
        newest = r.received_at if newest is None else max(newest, r.received_at)
    got = [(r.position, r.request_id, r.lag_seconds)
           for r in L.late_lookup_requests(spark, sf_dir).orderBy("position").collect()]
    assert got == want


def test_replicate_listings(spark, small_dir):
    lst = frame(small_dir, "listing")
    n = len(lst)
    got = L.replicate_listings(spark, small_dir).orderBy("seq").collect()
    assert len(got) == 25000
    for r in got[:3] + got[n - 1:n + 2] + got[-2:]:
        k, row = divmod(r.seq, n)
        src = lst.iloc[row]["id"]
        assert r.copy_no == k
        assert r.id == f"{src if src is not None else 'nan'}_{k}"


def test_assign_canonical_ids(spark, sf_dir):
    can = frame(sf_dir, "canonical_address")
    want = [(i + 1, r.hhid, r.address) for i, r in enumerate(can.itertuples(index=False))]
    got = [tuple(r) for r in C.assign_canonical_ids(spark, sf_dir).orderBy("new_id").collect()]
    assert got == want


def test_bucketed_positions_match_one_window(spark):
    rows = [(i, ["a", "b", "c"][i % 7 % 3], (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "pos bigint, g string, v bigint")
    got = {r.pos: (r.position, r.before)
           for r in running_max_before(position_within(df, ["g"], "pos", "position", bucket_rows=16),
                                       "v", "pos", "before", bucket_rows=16).collect()}
    counts, best = {}, None
    for pos, g, v in rows:
        counts[g] = counts.get(g, 0) + 1
        assert got[pos] == (counts[g], best)
        best = v if best is None else max(best, v)


def test_heavy_hitters_and_distinct_per_zip(spark, sf_dir):
    import regex
    rows = rows_in_order(sf_dir, "listing")
    n = len(rows)
    ws = r"[\p{White_Space}\x1c-\x1f]"
    counts = {}
    per_zip = {}
    for r in rows:
        line = r["address_line_1"]
        if line is not None:
            t = regex.sub(f"^{ws}+|{ws}+$", "", line)
            if t:
                counts[t] = counts.get(t, 0) + 1
        z = r["zip_code"]
        if z and line is not None:
            a = regex.sub(f"{ws}+", " ", regex.sub(f"^{ws}+|{ws}+$", "", line.lower()))
            e = per_zip.setdefault(z, [set(), 0])
            if a:
                e[0].add(a)
                e[1] += 1
    hh = {r.address_line_1: r.est_share for r in L.heavy_hitter_addresses(spark, sf_dir).collect()}
    for t, c in counts.items():
        if c / n >= 0.01:
            assert hh[t] == pytest.approx(c / n, rel=0.05)
        elif c / n < 0.009:
            assert t not in hh
    got = {r.zip: (r.est_distinct, r.rows) for r in L.approx_distinct_addresses_per_zip(spark, sf_dir).collect()}
    want = {z: (len(s), k) for z, (s, k) in per_zip.items() if k > 0}
    assert got.keys() == want.keys()
    for z, (d, k) in want.items():
        assert got[z][1] == k
        assert got[z][0] == pytest.approx(d, rel=0.05)


def test_canonical_page_offsets(spark, small_dir):
    ids = sorted(r.address_id for r in C.canonical_page(spark, small_dir, 0, 10_000).collect())
    assert [r.address_id for r in C.canonical_page(spark, small_dir, 100, 50).orderBy("address_id").collect()] == \
        ids[100:150]
    assert C.canonical_page(spark, small_dir, len(ids), 50).count() == 0

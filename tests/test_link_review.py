"""Reviews of stored results over small tables that the tests build."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from addrweave.plans import link_review as V
from addrweave.schema import CANONICAL_SCHEMA, LISTING_SCHEMA

RESULTS = "run string, transaction_id string, matched_address_id long, match_type string, confidence_score double"


@pytest.fixture
def tables(spark, tmp_path):
    """Writes the tables a test names; made-up rows, columns that a row lacks are null."""

    def write(**rows):
        kinds = {"match_result": RESULTS, "true_link": "transaction_id string, address_id long",
                 "listing": LISTING_SCHEMA, "canonical_address": CANONICAL_SCHEMA}
        for name, kind in kinds.items():
            given = rows.get(name, [])
            if not isinstance(kind, str):
                given = [tuple(r.get(f.name) for f in kind.fields) for r in given]
            spark.createDataFrame(given, kind).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_changes_between_runs(spark, tables):
    rows = [("current", "same", 1, "exact", 1.0), ("candidate", "same", 1, "exact", 1.0), ("current", "same", 1, "exact", 1.0),
            ("current", "nan", None, None, float("nan")), ("candidate", "nan", None, None, None),
            ("candidate", "new", 2, "exact", 1.0), ("current", "gone", 3, "exact", 1.0), ("candidate", "gone", None, None, None),
            ("current", "moved", 4, "exact", 1.0), ("candidate", "moved", 5, "exact", 1.0),
            ("current", "scored", 6, "phonetic", 0.6), ("candidate", "scored", 6, "phonetic", 0.7), ("other", "x", 1, "exact", 1.0)]
    folder = tables(match_result=rows)
    got = {r.transaction_id: r.change for r in V.match_changes_between_runs(spark, folder).collect()}
    assert got == {"new": "gained", "gone": "lost", "moved": "moved", "scored": "rescored"}
    turned = {r.transaction_id: r.change for r in V.match_changes_between_runs(spark, folder, "candidate", "current").collect()}
    assert turned == {"new": "lost", "gone": "gained", "moved": "moved", "scored": "rescored"}


def test_precision_and_recall(spark, tables):
    canonical = [dict(address_id=1, address="1 A ST", zip="1"), dict(address_id=2, address=" 1 a st ", zip="1"), dict(address_id=3, address="9 B ST", zip="1")]
    rows = [("r", "a", 2, "exact", 1.0), ("r", "a", 2, "exact", 1.0), ("r", "b", 3, "phonetic", 0.6), ("r", "c", 1, "exact", 1.0), ("r", "z", 1, "exact", 1.0),
            ("empty", "q", None, None, None)]
    folder = tables(match_result=rows, true_link=[("a", 1), ("b", 1), ("c", None)], canonical_address=canonical)
    got = {(r.run, r.match_type): tuple(r)[2:] for r in V.match_precision_recall(spark, folder).collect()}
    assert got == {("r", "all"): (3, 1, 1 / 3, 0.5), ("r", "exact"): (2, 1, 0.5, 0.5), ("r", "phonetic"): (1, 0, 0.0, 0.0), ("empty", "all"): (0, 0, None, 0.0)}


def test_distance_and_history(spark, tables):
    canonical = [dict(address_id=1, latitude=40.0, longitude=-74.0), dict(address_id=2, latitude=0.0, longitude=0.0)]
    listings = [dict(id="far", latitude=41.0, longitude=-74.0, list_date="2/1/2024", price=5.0), dict(id="far", latitude=40.0, longitude=-74.0),
                dict(id="near", latitude=40.001, longitude=-74.0, list_date="01/09/2024", price=3.0),
                dict(id="nan", latitude=math.nan, longitude=-74.0, list_date="3/1/2024", price=math.nan), dict(id="bad", latitude=9.0, longitude=9.0, list_date="13/45/2024")]
    rows = [("current", i, 1, "exact", 1.0) for i in ("far", "near", "nan", "missing")] + [("current", "bad", 2, "exact", 1.0)]
    folder = tables(match_result=rows, listing=listings, canonical_address=canonical)
    (far,) = V.distant_match_report(spark, folder).collect()
    assert far.transaction_id == "far" and far.distance_km == pytest.approx(6371 * math.pi / 180)
    got = [tuple(r) for r in V.address_listing_history(spark, folder).orderBy("seq").collect()]
    assert got == [(1, 1, "near", dt.date(2024, 1, 9), 3.0, None, None), (1, 2, "far", dt.date(2024, 2, 1), 5.0, 3.0, 2.0),
                   (1, 3, "nan", dt.date(2024, 3, 1), None, 5.0, None)]


def test_households_on_market(spark, tables):
    canonical = [dict(address_id=1, address="1 A ST", zip="1", hhid="h1"), dict(address_id=2, address="\u00a01 a st\t", zip="1", hhid="h2"),
                 dict(address_id=3, address="1 A ST", zip="2"), dict(address_id=4, address=None, zip="1"), dict(address_id=5, address=None, zip="1")]
    listings = [dict(id="a", status=" Active\u00a0", list_date="02/01/2024"), dict(id="b", status="active", list_date="1/9/2024"),
                dict(id="c", status="sold", list_date="1/1/2020"), dict(id="c", status="active"), dict(id="d", status="ACTIVE", list_date="13/45/2024")]
    rows = [("current", "a", 1, "exact", 1.0)] * 2 + [("current", "b", 2, "exact", 1.0), ("current", "c", 3, "exact", 1.0), ("current", "d", 4, "exact", 1.0),
            ("candidate", "a", 5, "exact", 1.0)]
    folder = tables(match_result=rows, listing=listings, canonical_address=canonical)
    got = sorted(map(tuple, V.households_on_market(spark, folder).collect()))
    assert got == [(1, "h1", None, 2, dt.date(2024, 1, 9)), (2, "h2", None, 2, dt.date(2024, 1, 9)), (4, None, None, 1, None)]

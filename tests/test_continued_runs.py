"""Jobs called again with the name of a run continue it: nothing is inserted or counted twice."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from addrweave.operators.ingest import load_listings as load
from addrweave.plans import listings as L
from addrweave.plans import matching as M
from addrweave.plans import streams as S
from addrweave.session import shared_dir
from addrweave.streaming.requests import stream_latency_windows


@pytest.mark.parametrize("job", [M.load_listings, L.load_listing_delta, S.stream_listing_landings, S.lookup_requests_by_window,
                                 S.lookup_latency_by_window])
def test_second_call_changes_nothing(spark, small_dir, job):
    first = job(spark, small_dir, run="again").collect()
    assert first and sorted(map(str, job(spark, small_dir, run="again").collect())) == sorted(map(str, first))


def test_reset_clears_the_named_run(spark, small_dir):
    state = load(M.raw_listings(spark, small_dir)).withColumn("matched_address_id", F.lit(7).cast("long"))
    table = f"{shared_dir(spark)}/addrweave/match_run-cleared/result"
    state.write.parquet(table)
    assert L.reset_match_state(spark, small_dir, run="cleared").where("matched_address_id is not null").count() == 0
    assert spark.read.parquet(table).count() == state.count()


def test_latency_of_late_and_missing_answers(spark):
    # Made-up requests and answers, the answer of "a" given twice and in a file before its request is known.
    folder = tempfile.mkdtemp(prefix="latency-")
    at = "timestamp_ntz'2024-01-01 00:0"
    asked = spark.sql(f"select * from values ('a', {at}1:00', '{{}}'), ('a', {at}1:00', '{{}}'), ('b', {at}2:00', '{{}}'), ('c', {at}6:00', '{{}}') t(request_id, received_at, body)")
    given = spark.sql(f"select * from values ('a', {at}1:09'), ('a', {at}1:02.5'), ('x', {at}1:01'), ('b', {at}1:59') t(request_id, responded_at)")
    asked.write.parquet(f"{folder}/asked")
    given.write.parquet(f"{folder}/given")
    rows = stream_latency_windows(spark, f"{folder}/asked", f"{folder}/given", f"{folder}/out").orderBy("window_start").collect()
    assert [tuple(r)[2:] for r in rows] == [(2, 2, -1.0, 2.5, 2.5), (1, 0, None, None, None)]


def test_import_of_csv_exports(spark):
    # Made-up exports: a repeated id, a missing one, and a cell with quotes, a comma and a line break.
    folder = Path(tempfile.mkdtemp(prefix="exports-"))
    (folder / "canonical.csv").write_text('address_id,address\n1,12 MAIN ST\n')
    (folder / "listing.csv").write_text('price,id,address_line_1,list_date\n1.005,a,"12 ""Main"", \n St ",2/3/2024\n2,a,other,\n3,,none,\n,b,,2/30/2024\n')
    for _ in range(2):
        got = M.import_csv_exports(spark, str(folder / "canonical.csv"), str(folder / "listing.csv"), run="exports")
        rows = [tuple(map(str, r)) for r in got.orderBy("id").select("id", "price", "address_line_1", "list_date").collect()]
        assert rows == [("a", "1.01", '12 "Main", \n St ', "2024-02-03"), ("b", "None", "None", "None")]

"""Streaming jobs: equal to their batch form, and a restart from the checkpoint re-emits nothing."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from addrweave.plans import listings as L
from addrweave.plans.matching import canonical
from addrweave.streaming.requests import stream_dedupe, stream_lookups


def split_requests(small_dir: str, parts: int) -> tuple[str, list]:
    """Write the request table as ``parts`` files in name order inside a fresh folder."""
    rows = pq.read_table(os.path.join(small_dir, "lookup_request.parquet"))
    folder = tempfile.mkdtemp(prefix="requests-")
    step = -(-rows.num_rows // parts)
    for i in range(parts):
        pq.write_table(rows.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder, rows.to_pylist()


def test_dedupe_restart_emits_each_request_once(spark, small_dir):
    folder, rows = split_requests(small_dir, 3)
    out = tempfile.mkdtemp(prefix="dedupe-")
    stream_dedupe(spark, folder, out, max_files=1)
    # A redelivery lands after the first run; the restarted stream must not emit its id again.
    again = pq.read_table(os.path.join(folder, "part-000.parquet")).slice(0, 5)
    pq.write_table(again, os.path.join(folder, "part-900.parquet"))
    result = stream_dedupe(spark, folder, out, max_files=1)
    ids = [r.request_id for r in result.select("request_id").collect()]
    assert len(ids) == len(set(ids)) == len({r["request_id"] for r in rows})
    counts = {}
    for r in rows + again.to_pylist():
        counts[r["request_id"]] = counts.get(r["request_id"], 0) + 1
    assert {r.request_id: r.deliveries for r in result.collect()} == counts


def test_lookup_stream_equals_batch(spark, small_dir):
    folder, _ = split_requests(small_dir, 2)
    can = canonical(spark, small_dir)
    streamed = stream_lookups(spark, folder, can, tempfile.mkdtemp(prefix="lookups-"), max_files=1)
    batch = L.lookup_batch(spark, small_dir)
    cols = ["request_id", "normalized_address", "status_code", "unmatch_reason",
            F.col("match.address_id").alias("address_id"), F.col("match.confidence_score").alias("conf")]
    assert sorted(streamed.select(*cols).collect()) == sorted(batch.select(*cols).collect())

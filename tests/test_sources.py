"""Readers and writers: CSV round trips keep text exactly; columns are aligned by name."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import types as T

from addrweave.schema import CANONICAL_SCHEMA
from addrweave.sources.tables import align, read_csv, read_csv_typed, write_csv


def test_csv_round_trip_keeps_blanks_quotes_and_breaks(spark):
    # Made-up cells: empty, null, surrounding blanks, tab, quotes, comma and a line break.
    rows = [("a", "", None), ("b", None, 'x, "y"'), ("c", "  12 Main St ", "\tline\nbreak")]
    df = spark.createDataFrame(rows, "id string, p string, q string")
    path = write_csv(df, tempfile.mkdtemp(prefix="csv-") + "/out")
    assert sorted(map(str, read_csv_typed(spark, path, df.schema).collect())) == sorted(map(str, df.collect()))
    whole = "".join(p.read_text() for p in sorted(Path(path).glob("part-*")))
    assert whole.startswith("id,p,q\n") and whole.count("id,p,q") == 1


def test_align_adds_missing_and_drops_extra_columns(spark):
    df = spark.createDataFrame([(1, "12 MAIN ST", "junk")], "address_id long, address string, extra string")
    out = align(df, CANONICAL_SCHEMA)
    assert out.columns == [f.name for f in CANONICAL_SCHEMA.fields]
    r = out.collect()[0]
    assert (r.address_id, r.address, r.hhid, r.latitude) == (1, "12 MAIN ST", None, None)


def test_read_csv_matches_columns_by_header(spark):
    path = tempfile.mkdtemp(prefix="csv-")
    Path(path, "export.csv").write_text("zzz,address\nx1,9 Oak Ave\n")
    schema = T.StructType([T.StructField("address", T.StringType()), T.StructField("hhid", T.StringType())])
    assert [tuple(r) for r in read_csv(spark, path, schema).collect()] == [("9 Oak Ave", None)]

"""Address parsing over built listing rows, including blank and odd inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from addrweave.operators.parse import needs_parse, parse_listings
from addrweave.schema import REASON_EMPTY

FIELDS = ["parsed_street_number", "parsed_pre_directional", "parsed_street_name", "parsed_street_suffix",
          "parsed_unit", "normalized_address", "parse_reason"]


def parse_rows(spark, lines):
    """Parse made-up address lines (invented for the tests) and return the parsed fields per row."""
    df = spark.createDataFrame([(str(i), l1, l2) for i, (l1, l2) in enumerate(lines)],
                               "id string, address_line_1 string, address_line_2 string")
    out = parse_listings(df).orderBy(F.col("id").cast("int")).select(*FIELDS).collect()
    return [r.asDict() for r in out]


def test_tagger_path(spark):
    rows = parse_rows(spark, [("12 North Marlow Street", "Apt 3B"), ("12 N. Marlow St", None),
                              ("227-229 Lorimer Avenue Unit #4", None), ("North Street", None)])
    assert rows[0]["normalized_address"] == "12 N MARLOW ST APT 3B"
    assert rows[0]["parsed_unit"] == "3B"
    # 'St' is a recognised suffix but only an exact 'ST'/'AVE' survives normalisation, and a
    # directional written with a dot is kept as written.
    assert rows[1]["normalized_address"] == "12 N. MARLOW"
    assert rows[2]["parsed_street_number"] == "227-229"
    assert rows[2]["normalized_address"] == "227-229 LORIMER AVE APT 4"
    assert rows[3]["parsed_street_name"] == "North"
    assert rows[3]["parsed_pre_directional"] == ""


def test_pattern_fallback(spark):
    rows = parse_rows(spark, [("PO Box 12", None), ("Broadway Unit 3B", None), ("Broadway Unit3B", None)])
    assert (rows[0]["parsed_street_number"], rows[0]["parsed_street_name"], rows[0]["normalized_address"]) == \
        ("12", "PO Box", "12 PO BOX")
    assert rows[1]["parsed_pre_directional"] == "w"
    assert rows[1]["parsed_unit"] == "3B"
    assert rows[1]["normalized_address"] == "3 W BROADWAY UNIT 3B"
    assert rows[2]["parsed_unit"] == ""
    assert rows[2]["normalized_address"] == "3 W BROADWAY UNIT"


def test_blank_and_empty_inputs(spark):
    rows = parse_rows(spark, [(None, None), ("", ""), ("   ", None), ("\t ", None)])
    for r in rows[:2]:
        assert r["parse_reason"] == REASON_EMPTY
        assert all(r[f] == "" for f in FIELDS[:-1])
    for r in rows[2:]:
        assert r["parse_reason"] is None
        assert r["normalized_address"] == ""


def test_unicode_and_long_lines(spark):
    long_line = "12 Peña Street " + "x" * 5000
    rows = parse_rows(spark, [("12 Peña Street", None), ("7 Zoë Ave", "#4D/5D"), (long_line, None)])
    assert rows[0]["normalized_address"] == "12 PEÑA ST"
    assert rows[1]["parsed_unit"] == "4D5D"
    assert rows[2]["normalized_address"] is not None


def test_needs_parse_picks_unfinished_rows(spark):
    df = spark.createDataFrame([("a", "1", "X", ""), ("b", None, "X", ""), ("c", "1", "X", None)],
                               "id string, parsed_street_number string, parsed_street_name string, parsed_unit string")
    assert sorted(r.id for r in needs_parse(df).collect()) == ["b", "c"]

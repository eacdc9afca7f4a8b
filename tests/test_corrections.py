"""Inputs that earlier versions read wrongly."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from addrweave.operators.candidates import PART_ROWS, block_pairs
from addrweave.operators.match import fuzzy_candidates
from addrweave.operators.waterfall import match_keys
from addrweave.plans import listings, matching


def test_a_large_block_is_paired_once(spark):
    n = 2 * PART_ROWS + 7
    left = spark.range(n).select(F.col("id").cast("string").alias("a"), F.lit("k").alias("block"))
    pairs = block_pairs(left, left.select(F.col("a").alias("b"), "block"), "a")
    assert pairs.count() == n * n == pairs.distinct().count()


def test_matching_leaves_no_cached_table(spark):
    keys = spark.createDataFrame([("1 A ST",), ("1 ASH STREET WEST",)], "n string")
    canonical = spark.createDataFrame([(1, "1 A ST", None, None), (2, "1 ASH STREET WESR", None, None)], "address_id long, address string, metaphone_key string, soundex_key string")
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert match_keys(keys, canonical).all().count() == 2
    assert fuzzy_candidates(keys, canonical, 0.7).count() == 2
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_a_resumed_run_parses_rows_that_were_not_parsed(spark, small_dir):
    found = listings.resume_match_run(spark, small_dir).where("match_type = 'exact'").first()
    canonical = matching.canonical(spark, small_dir)
    state = matching.parsed_listings(spark, small_dir).where(F.col("id") == found.id)
    lost = state.withColumns({c: F.lit(None).cast(t) for c, t in [
        ("normalized_address", "string"), ("matched_address_id", "long"), ("matched_address", "string"), ("match_type", "string"),
        ("confidence_score", "double"), ("unmatch_reason", "string")]})
    assert listings.resume_from(lost, canonical).first().matched_address_id == found.matched_address_id

"""Named batch jobs of the matching run, each a function of (spark, data_dir).

``data_dir`` is a folder of ``NAME.parquet`` tables (canonical_address, listing,
listing_delta, lookup_request). Jobs that persist a table write it under a fresh
folder inside the shared checkpoint folder and return the table read back, so
what the caller sees is what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest
from ..operators import review
from ..operators.match import BATCH, fill_phonetic_keys
from ..operators.match import match_exact as match_exact_tier
from ..operators.parse import parse_listing_texts, parse_listings as parse_rows
from ..operators.reports import final_output, match_summary, unmatched_report
from ..operators.waterfall import attach_matches, distinct_keys, match_keys
from ..schema import CANONICAL_SCHEMA, LISTING_SCHEMA
from ..session import run_dir
from ..sources.tables import POS, materialize, read_csv, read_csv_typed, read_parquet, stored, table_path, temporary_tables, write_csv, write_table


def canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical list with its fixed 22-column schema (columns aligned by name)."""
    return read_parquet(spark, table_path(data_dir, "canonical_address"), CANONICAL_SCHEMA)


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing export (31 columns) with its input position ``_pos``."""
    return read_parquet(spark, table_path(data_dir, "listing"), LISTING_SCHEMA, ordered=True)


def loaded_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listings: the first row of each non-null id."""
    return ingest.load_listings(raw_listings(spark, data_dir))


def parsed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded listings with parsed components and normalised address."""
    return parse_rows(loaded_listings(spark, data_dir))


def load_canonical_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the canonical list with the fixed schema and overwrite the canonical table."""
    out = run_dir(spark, "canonical_address")
    write_table(canonical(spark, data_dir), out)
    return spark.read.schema(CANONICAL_SCHEMA).parquet(out)


def load_listings(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Typed load of listings (first record per id wins) into the listings table; ids that it holds already are skipped."""
    out = run_dir(spark, "listings", run)
    write_table(ingest.load_listings(raw_listings(spark, data_dir), stored(spark, out)), out, "append")
    return spark.read.parquet(out)


def import_csv_exports(spark: SparkSession, canonical_csv: str, listing_csv: str, run: str | None = None) -> DataFrame:
    """Load CSV exports of the canonical list and of the listings into the typed tables that matching reads.

    Empty cells are null. The canonical table is replaced; listings that are loaded already stay as they
    are, so importing the same files again changes nothing.
    """
    out = run_dir(spark, "csv_import", run)
    listings = f"{out}/listings"
    write_table(read_csv(spark, canonical_csv, CANONICAL_SCHEMA, line_breaks=True).replace("", None), f"{out}/canonical_address")
    with temporary_tables(spark):
        # Written once, as the place of a row is only fixed within one reading of the files.
        raw = materialize(read_csv(spark, listing_csv, LISTING_SCHEMA, ordered=True).replace("", None), "exports")
        write_table(ingest.load_listings(raw, stored(spark, listings)), listings, "append")
    return spark.read.parquet(listings)


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw listings into loadable and quarantined rows; returns row_no, id, reason.

    Good rows go to the listings table, failing rows with their reason to a
    quarantine table, and the counts per reason to a small report table.
    """
    out = run_dir(spark, "validate_listings")
    checked = ingest.validate_listings(raw_listings(spark, data_dir))
    write_table(checked, f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    good = checked.where(F.col("reason").isNull()).drop("row_no", "reason", POS)
    write_table(ingest.type_listings(good), f"{out}/listings")
    write_table(checked.where(F.col("reason").isNotNull()).drop(POS), f"{out}/quarantine")
    write_table(checked.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")), f"{out}/reason_counts")
    return checked.select("row_no", "id", "reason")


def parse_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed components and normalised address of every loaded listing."""
    p = parsed_listings(spark, data_dir)
    return p.select("id", "raw_address", "parsed_street_number", "parsed_pre_directional", "parsed_street_name",
                    "parsed_street_suffix", "parsed_unit", "normalized_address",
                    F.col("parse_reason").alias("unmatch_reason"))


def export_parsed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed-data CSV (id, raw address, six parsed components) for review."""
    df = parse_listings(spark, data_dir).drop("unmatch_reason")
    out = run_dir(spark, "parsed_data")
    write_csv(df, out)
    return read_csv_typed(spark, out, df.schema)


def fill_phonetic_keys_job(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """Canonical table with metaphone and soundex keys filled where missing (all when forced)."""
    out = run_dir(spark, "canonical_keyed")
    write_table(fill_phonetic_keys(canonical(spark, data_dir), force=force), out)
    return spark.read.parquet(out).select("address_id", "address", "metaphone_key", "soundex_key")


def _tiers(spark: SparkSession, data_dir: str):
    parsed, texts = parse_listing_texts(loaded_listings(spark, data_dir))
    can = canonical(spark, data_dir)
    return parsed, match_keys(distinct_keys(texts), can, BATCH)


def _tier_rows(parsed: DataFrame, matches: DataFrame) -> DataFrame:
    m = matches.withColumnRenamed("n", "normalized_address")
    return parsed.join(m, "normalized_address", "inner").select(
        "id", "normalized_address", "matched_address_id", "match_type", "confidence_score")


def match_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose normalised address equals a canonical text (lowest id wins), confidence 1.0."""
    parsed, tiers = _tiers(spark, data_dir)
    return _tier_rows(parsed, tiers.exact)


def match_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings left by the exact tier and linked through prefix blocks and trigram scores."""
    parsed, tiers = _tiers(spark, data_dir)
    return _tier_rows(parsed, tiers.fuzzy)


def match_phonetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings left by exact and fuzzy tiers, linked through metaphone or soundex keys."""
    parsed, tiers = _tiers(spark, data_dir)
    return _tier_rows(parsed, tiers.phonetic)


def waterfall_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded listing with its match (or reason), computed in one plan."""
    parsed, tiers = _tiers(spark, data_dir)
    return attach_matches(parsed, tiers.all())


def run_match_waterfall(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Whole batch run: keyed canonical table, result table, final output CSV and unmatched report CSV.

    The canonical list is written once with its phonetic keys filled, and every tier reads
    that table; the result holds one row per loaded listing.
    """
    out = run_dir(spark, "match_run", run)
    write_table(fill_phonetic_keys(canonical(spark, data_dir)), f"{out}/canonical_keyed")
    keyed = spark.read.parquet(f"{out}/canonical_keyed")
    with temporary_tables(spark):
        parsed, texts = parse_listing_texts(loaded_listings(spark, data_dir))
        tiers = match_keys(distinct_keys(texts), keyed, BATCH, keyed_canonical=keyed)
        write_table(attach_matches(parsed, tiers.all()), f"{out}/result")
    result = spark.read.parquet(f"{out}/result")
    write_csv(final_output(result), f"{out}/output")
    write_csv(unmatched_report(result), f"{out}/unmatched_report")
    return result.select("id", "normalized_address", "matched_address_id", "match_type", "confidence_score",
                         "unmatch_reason")


def final_match_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per loaded listing: transaction_id, matched_address_id, confidence_score, match_type."""
    return final_output(waterfall_result(spark, data_dir))


def unmatched_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched listings with display address and final reason."""
    return unmatched_report(waterfall_result(spark, data_dir))


def match_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final counts by match type and reason, with run-wide step metrics."""
    return match_summary(waterfall_result(spark, data_dir))


def fuzzy_margin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy links that are close calls: the runner-up candidate scores within 0.02 of the winner.

    Over the texts the fuzzy tier sees (loaded listings left by the exact tier), with the
    number of listings holding each text, for manual review of ambiguous links.
    """
    parsed, texts = parse_listing_texts(loaded_listings(spark, data_dir))
    can = canonical(spark, data_dir)
    keys = distinct_keys(texts)
    rest = keys.join(match_exact_tier(keys, can).select("n"), "n", "left_anti")
    close = review.fuzzy_close_calls(rest, can, BATCH)
    counts = (parsed.where(F.col("normalized_address") != "")
              .groupBy(F.col("normalized_address").alias("n")).agg(F.count(F.lit(1)).alias("listings")))
    return close.join(counts, "n").select(
        F.col("n").alias("normalized_address"), "listings", "best_address_id", "best_address", "best_confidence",
        "runner_up_address_id", "runner_up_address", "runner_up_confidence", "margin")

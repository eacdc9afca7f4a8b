"""Jobs over listings, landings and lookup requests, and analytics over the match result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import delta as dl
from ..operators import ingest, listing_reports as lr, lookup
from ..operators.match import BATCH, LOOKUP, match_exact, match_fuzzy
from ..operators.order import running_max_before
from ..operators import analytics
from ..operators.parse import PARSED_COLUMNS, needs_parse, parse_listing_texts, parse_listings as parse_rows
from ..operators import versions
from ..operators.refresh import refresh_matches
from ..operators.reports import final_output, unmatched_report
from ..operators.waterfall import attach_matches, distinct_keys, match_keys, run_listing_waterfall, run_waterfall
from ..schema import (DELTA_SCHEMA, EXACT, FUZZY, LISTING_NAMES, PHONETIC, REASON_EMPTY, REASON_NO_EXACT,
                      REASON_NO_PHONETIC, REQUEST_SCHEMA)
from ..session import run_dir
from ..sources.bucketed import BUCKET, read_buckets, store_changes
from ..sources.tables import POS, materialize, read_parquet, stored, table_path, temporary_tables, write_csv, write_table
from .matching import canonical, loaded_listings, raw_listings, waterfall_result


def raw_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed listings with their input position."""
    return read_parquet(spark, table_path(data_dir, "listing_delta"), DELTA_SCHEMA, ordered=True)


def requests(spark: SparkSession, data_dir: str, ordered: bool = False) -> DataFrame:
    """Lookup requests as delivered (with position when ``ordered``)."""
    return read_parquet(spark, table_path(data_dir, "lookup_request"), REQUEST_SCHEMA, ordered=ordered)


# ---- listing reports ---------------------------------------------------------------------------

def report_address_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display address of every listing row as the unmatched report prints it."""
    return lr.address_text(raw_listings(spark, data_dir))


def top_listing_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 street lines with the most listings."""
    return lr.top_street_lines(raw_listings(spark, data_dir), 20)


def heavy_hitter_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street lines holding at least 1% of all listings."""
    return lr.heavy_hitters(raw_listings(spark, data_dir), 0.01)


def approx_distinct_addresses_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct street addresses per zip code, for sizing match blocks (counted exactly in two aggregation steps)."""
    return lr.distinct_addresses_per_zip(raw_listings(spark, data_dir))


def listing_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable, blank and unreadable values of the four date columns."""
    return lr.date_audit(raw_listings(spark, data_dir))


def listing_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids occurring more than once: resends versus conflicting versions."""
    return lr.id_conflicts(raw_listings(spark, data_dir))


def replicate_listings(spark: SparkSession, data_dir: str, target: int = 25000) -> DataFrame:
    """Listings grown to ``target`` rows with copy-suffixed ids, also written as CSV."""
    copies = lr.replicate(raw_listings(spark, data_dir), target)
    out = run_dir(spark, "simulated_listings")
    write_csv(copies.select(*LISTING_NAMES), f"{out}/csv")
    write_table(copies, f"{out}/table")
    return spark.read.parquet(f"{out}/table").select("seq", "copy_no", "id", "status", "price",
                                                     "address_line_1", "address_line_2")


def evolve_listing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings table with the parse and match columns it lacks added in place, and all its columns.

    The raw listings are written as a catalog table; the missing columns are then
    added with ``ALTER TABLE ... ADD COLUMNS``, so no data file is rewritten and a
    second application adds nothing. The table is only named in the catalog while it is altered.
    """
    out = run_dir(spark, "listings_evolved")
    write_table(raw_listings(spark, data_dir).drop(POS), out)
    name = "listings_" + out.rsplit("-", 1)[-1]
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{out}'")
    try:
        ingest.add_match_columns_in_place(spark, name)
        schema = spark.table(name).schema
    finally:
        # The data of a table with a location of its own stays.
        spark.sql(f"DROP TABLE {name}")
    return spark.read.schema(schema).parquet(out)


def reset_match_state(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Listings table with all earlier parse/match results cleared; earlier report files emptied too.

    With ``run`` it clears the result and the report files of that run of the waterfall. The stored table is rewritten through a staging folder (a table can not be
    overwritten while it is read), then the output and unmatched files are replaced
    by empty ones with their headers.
    """
    out = run_dir(spark, "match_run", run)
    table = f"{out}/result"
    if stored(spark, table) is None:
        write_table(ingest.add_match_columns(raw_listings(spark, data_dir).drop(POS)), table)
    with temporary_tables(spark):
        write_table(materialize(ingest.reset_match_columns(spark.read.parquet(table)), "staging"), table)
    write_csv(spark.createDataFrame([], OUTPUT_SCHEMA), f"{out}/output")
    write_csv(spark.createDataFrame([], UNMATCHED_SCHEMA), f"{out}/unmatched_report")
    return spark.read.parquet(table)


OUTPUT_SCHEMA = "transaction_id string, matched_address_id bigint, confidence_score double, match_type string"
UNMATCHED_SCHEMA = "transaction_id string, raw_address string, unmatch_reason string"


# ---- landings ---------------------------------------------------------------------------------

def load_listing_delta(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Append landed listings of new ids to the loaded listings, recording applied files.

    The listings table and a ledger of applied landing files live in one run folder;
    files already in the ledger are skipped, so a resumed run never applies a file twice,
    and ids already in the table are never inserted again.
    """
    out = run_dir(spark, "listings_with_delta", run)
    if stored(spark, f"{out}/applied_files") is None:
        base = dl.loaded_base(raw_listings(spark, data_dir))
        write_table(base.select(*dl.DELTA_VIEW, POS), f"{out}/listings")
        write_table(spark.createDataFrame([], "source_file string"), f"{out}/applied_files")
    apply_landings(spark, raw_delta(spark, data_dir), out)
    return spark.read.parquet(f"{out}/listings").select(*dl.DELTA_VIEW)


def apply_landings(spark: SparkSession, landed: DataFrame, table_dir: str) -> None:
    """Insert-ignore the landed rows of files not yet applied into ``table_dir``'s listings."""
    applied = spark.read.parquet(f"{table_dir}/applied_files")
    todo = landed.join(applied, "source_file", "left_anti")
    have = spark.read.parquet(f"{table_dir}/listings").select("id")
    new = dl.new_from_delta(todo, have)
    new.select(*dl.DELTA_VIEW, POS).write.mode("append").parquet(f"{table_dir}/listings")
    todo.select("source_file").distinct().write.mode("append").parquet(f"{table_dir}/applied_files")


def delta_changed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose id is loaded but whose content differs: what insert-ignore discards."""
    return dl.changed_records(raw_listings(spark, data_dir), raw_delta(spark, data_dir))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: applied, existing, repeat, null-id and late rows."""
    return dl.file_audit(raw_listings(spark, data_dir), raw_delta(spark, data_dir))


def merge_delta_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the newly landed listings and merge them into the match table, earlier rows untouched."""
    out = run_dir(spark, "match_table")
    can = canonical(spark, data_dir)
    write_table(waterfall_result(spark, data_dir).drop("raw_address", "parse_reason"), f"{out}/matches")
    existing = spark.read.parquet(f"{out}/matches")
    new = dl.new_from_delta(raw_delta(spark, data_dir), existing.select("id"))
    typed = ingest.type_listings(new.select(*LISTING_NAMES))
    delta_matches = run_listing_waterfall(typed, can).drop("raw_address", "parse_reason")
    delta_matches.select(*existing.columns).write.mode("append").parquet(f"{out}/matches")
    return spark.read.parquet(f"{out}/matches").select(
        "id", "normalized_address", "matched_address_id", "match_type", "confidence_score", "unmatch_reason")


def refresh_matches_after_updates(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Stored matches after listings landed again with other addresses, or the canonical list changed.

    Only listings whose match could change are matched again, and only buckets of the match table with a change
    are written; the result is that of a full run. The match table and the canonical list it was made with are stored. Called again with the same ``run``, the job compares
    both with the tables as they are then; a new run starts with the matches of the loaded listings.
    """
    out = run_dir(spark, "refreshed_matches", run)
    matches, addresses = f"{out}/matches", f"{out}/canonical_address"
    can = canonical(spark, data_dir)
    if stored(spark, matches) is None or stored(spark, addresses) is None:
        with temporary_tables(spark):
            store_changes(waterfall_result(spark, data_dir), matches, "id")
        write_table(can, addresses)
    with temporary_tables(spark):
        latest = ingest.type_listings(dl.latest_versions(raw_listings(spark, data_dir), raw_delta(spark, data_dir)))
        result = refresh_matches(read_buckets(spark, matches, "id").drop(BUCKET), latest, spark.read.parquet(addresses), can)
        store_changes(result, matches, "id")
    # Last: after a stop before this line, the next call finds the same changes once more.
    write_table(can, addresses)
    return read_buckets(spark, matches, "id").select(
        "id", "normalized_address", "matched_address_id", "match_type", "confidence_score", "unmatch_reason")


def listing_versions(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Every version of a listing with the time it held, from the loaded records and all that landed later.

    The first call of a ``run`` writes the version table of all landing files but the newest; each call then
    applies the newest one to the stored table.
    """
    out = run_dir(spark, "listing_versions", run)
    landed = versions.landed_records(raw_delta(spark, data_dir))
    newest = landed.agg(F.max("source_file")).first()[0]
    is_newest = F.col("source_file").eqNullSafe(F.lit(newest))
    with temporary_tables(spark):
        if stored(spark, out) is None:
            versions.write_versions(versions.loaded_records(raw_listings(spark, data_dir)).unionByName(landed.where(~is_newest)), out)
        if newest is not None:
            versions.apply_landing(landed.where(is_newest), out)
    return read_buckets(spark, out, "id").where("version is not null").select(
        "id", "version", "source_file", "valid_from", "valid_to", "status", "price", "address_line_1")


def landing_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: listings it newly applied, matched per tier, and unmatched by reason.

    The applied rows are those an insert-ignore load takes from the file (first row of each
    id not yet loaded); they run through the whole waterfall, and the counts per file show
    an export whose addresses stopped matching as soon as it lands.
    """
    existing = dl.loaded_base(raw_listings(spark, data_dir)).select("id")
    new = dl.new_from_delta(raw_delta(spark, data_dir), existing)
    typed = ingest.type_listings(new.select(*LISTING_NAMES, "source_file"))
    result = run_listing_waterfall(typed, canonical(spark, data_dir))
    return result.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("applied"),
        F.count_if(F.col("match_type") == EXACT).alias("exact"),
        F.count_if(F.col("match_type") == FUZZY).alias("fuzzy"),
        F.count_if(F.col("match_type") == PHONETIC).alias("phonetic"),
        F.count_if(F.col("unmatch_reason") == REASON_EMPTY).alias("empty_address"),
        F.count_if(F.col("unmatch_reason") == REASON_NO_EXACT).alias("no_exact_match"),
        F.count_if(F.col("unmatch_reason") == REASON_NO_PHONETIC).alias("no_phonetic_match"),
    )


# ---- incremental runs -------------------------------------------------------------------------

def incremental_parse_rows(table: DataFrame) -> DataFrame:
    """Parse only rows whose parsed columns are still null; rows already parsed are kept as they are."""
    todo = needs_parse(table)
    done = table.where(F.col("parsed_street_number").isNotNull() & F.col("parsed_street_name").isNotNull()
                       & F.col("parsed_unit").isNotNull())
    parsed = parse_rows(todo.drop("raw_address", "parse_reason")).drop("raw_address", "parse_reason")
    return done.unionByName(parsed.select(*done.columns))


def incremental_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the listings table where its parsed columns are null (all of them after a schema change)."""
    out = run_dir(spark, "listings_parsed")
    table = ingest.add_match_columns(loaded_listings(spark, data_dir))
    write_table(incremental_parse_rows(table), out)
    return spark.read.parquet(out).select("id", "parsed_street_number", "parsed_pre_directional",
                                          "parsed_street_name", "parsed_street_suffix", "parsed_unit",
                                          "normalized_address")


def resume_from(state: DataFrame, canonical_df: DataFrame) -> DataFrame:
    """Finish a stopped run: rows with a match or a final reason stay, the rest run the remaining tiers."""
    finished = F.col("matched_address_id").isNotNull() | F.col("unmatch_reason").isNotNull()
    done = state.where(finished)
    rest = state.where(~finished)
    if "normalized_address" in rest.columns:
        # Rows without a normalised text were not parsed before the stop, or not to the end.
        parsed = rest.where(F.col("normalized_address").isNotNull())
        raw = rest.where(F.col("normalized_address").isNull()).drop("raw_address", "parse_reason", *PARSED_COLUMNS)
        rest = parsed.unionByName(parse_rows(raw), allowMissingColumns=True)
    else:
        rest = parse_rows(rest.drop("raw_address"))
    finished_rest = run_waterfall(rest, canonical_df)
    return done.unionByName(finished_rest.select(*done.columns))


def resume_match_run(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """A run stopped after the exact tier, then resumed: ends with the same result as one full run.

    With ``run`` the state that an earlier call left is taken up, and only its open rows are worked on.
    """
    out = run_dir(spark, "resumed_run", run)
    can = canonical(spark, data_dir)
    if stored(spark, f"{out}/stopped") is None:
        with temporary_tables(spark):
            write_table(_after_exact_tier(spark, data_dir, can), f"{out}/stopped")
    if stored(spark, f"{out}/finished") is None:
        with temporary_tables(spark):
            write_table(resume_from(spark.read.parquet(f"{out}/stopped"), can), f"{out}/finished")
    return spark.read.parquet(f"{out}/finished").select(
        "id", "normalized_address", "matched_address_id", "match_type", "confidence_score", "unmatch_reason")


def _after_exact_tier(spark: SparkSession, data_dir: str, can: DataFrame) -> DataFrame:
    """State of a run that has parsed all listings and matched equal texts only."""
    parsed, texts = parse_listing_texts(loaded_listings(spark, data_dir))
    return attach_matches(parsed, match_exact(distinct_keys(texts), can)).withColumn(
        "unmatch_reason", F.when(F.col("matched_address_id").isNull() & F.col("parse_reason").isNull(),
                                 F.lit(None).cast("string")).otherwise(F.col("unmatch_reason")))


def simulated_full_run(spark: SparkSession, data_dir: str, target: int = 25000) -> DataFrame:
    """Load test: replicate listings to ``target`` rows, then the whole waterfall and both reports."""
    out = run_dir(spark, "simulated_run")
    copies = lr.replicate(raw_listings(spark, data_dir), target)
    loaded = ingest.load_listings(copies.withColumnRenamed("seq", POS).drop("copy_no"))
    with temporary_tables(spark):
        write_table(run_listing_waterfall(loaded, canonical(spark, data_dir)), f"{out}/result")
    r = spark.read.parquet(f"{out}/result")
    write_csv(final_output(r), f"{out}/output")
    write_csv(unmatched_report(r), f"{out}/unmatched_report")
    return final_output(r)


# ---- lookups ----------------------------------------------------------------------------------

def validate_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable address or client error per request id."""
    return lookup.validate_requests(requests(spark, data_dir))


def lookup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup waterfall answers (400/200/404) for every request id."""
    return lookup.answer(lookup.validate_requests(requests(spark, data_dir)), canonical(spark, data_dir), LOOKUP)


def late_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that reach the stream after newer ones, with their lag in seconds."""
    r = running_max_before(requests(spark, data_dir, ordered=True), "received_at", POS, "newest_before")
    # Difference of the two wall-clock values, independent of the session time zone.
    lag = F.expr("timestampdiff(MICROSECOND, received_at, newest_before)") / F.lit(1e6)
    return (r.where(F.col("received_at") < F.col("newest_before"))
            .select((F.col(POS) + 1).alias("position"), "request_id", "received_at", "newest_before",
                    lag.cast("double").alias("lag_seconds")))


def lookup_profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings the looser lookup fuzzy profile links but the batch fuzzy tier leaves unmatched."""
    parsed, texts = parse_listing_texts(loaded_listings(spark, data_dir))
    can = canonical(spark, data_dir)
    tiers = match_keys(distinct_keys(texts), can, BATCH)
    left = tiers.keys.join(tiers.exact.select("n"), "n", "left_anti").join(tiers.fuzzy.select("n"), "n", "left_anti")
    loose = match_fuzzy(left, can, LOOKUP).withColumnRenamed("n", "normalized_address")
    return parsed.join(loose, "normalized_address").select(
        "id", "normalized_address", F.col("matched_address_id").alias("lookup_address_id"),
        F.col("matched_address").alias("lookup_address"), F.col("confidence_score").alias("lookup_confidence"))


# ---- analytics over the match result ----------------------------------------------------------

def most_linked_canonical_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical addresses ranked by linked listings, split by match type."""
    return analytics.most_linked(waterfall_result(spark, data_dir), canonical(spark, data_dir))


def match_rate_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of listings per tier and unmatched, per city and state."""
    return analytics.match_rate_by_city(waterfall_result(spark, data_dir))


def confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate confidence quantiles per match type."""
    return analytics.confidence_quantiles(waterfall_result(spark, data_dir))


# ---- reference SQL (standard SQL with DuckDB functions) over the table views, one per job -------------------

# Unicode white space (and the four separator controls Python also strips) as an RE2 class.
_WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

TOP_LISTING_ADDRESSES_SQL = f"""
WITH lines AS (
    SELECT regexp_replace(address_line_1, '^{_WS}+|{_WS}+$', '', 'g') AS line, id
    FROM listing WHERE address_line_1 IS NOT NULL
), counted AS (
    SELECT line AS address_line_1, count(*) AS listings, count(DISTINCT id) AS distinct_ids
    FROM lines WHERE line <> '' GROUP BY line
)
SELECT CAST(row_number() OVER (ORDER BY listings DESC, address_line_1) AS INTEGER) AS rank,
       address_line_1, listings, distinct_ids
FROM counted
ORDER BY listings DESC, address_line_1
LIMIT 20
"""

LISTING_DATE_AUDIT_SQL = f"""
WITH cells AS (
    SELECT 'created_at' AS column_name, created_at AS v FROM listing
    UNION ALL SELECT 'updated_at', updated_at FROM listing
    UNION ALL SELECT 'list_date', list_date FROM listing
    UNION ALL SELECT 'pending_date', pending_date FROM listing
), checked AS (
    SELECT column_name,
           v IS NULL OR regexp_replace(v, '^{_WS}+|{_WS}+$', '', 'g') = '' AS blank,
           CASE WHEN regexp_full_match(v, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                THEN CAST(try_strptime(v, '%m/%d/%Y') AS DATE) END AS d
    FROM cells
)
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE blank) AS blank, count(d) AS parsed,
       count(*) - count(*) FILTER (WHERE blank) - count(d) AS unreadable, min(d) AS min_date, max(d) AS max_date
FROM checked
GROUP BY column_name
"""

# Every raw column unchanged, then the parse and match columns without a value.
EVOLVED_LISTINGS_SQL = RESET_LISTINGS_SQL = """
SELECT *, CAST(NULL AS VARCHAR) AS parsed_street_number, CAST(NULL AS VARCHAR) AS parsed_street_name,
       CAST(NULL AS VARCHAR) AS parsed_street_suffix, CAST(NULL AS VARCHAR) AS parsed_pre_directional,
       CAST(NULL AS VARCHAR) AS parsed_unit, CAST(NULL AS VARCHAR) AS parsed_zip,
       CAST(NULL AS VARCHAR) AS normalized_address, CAST(NULL AS BIGINT) AS matched_address_id,
       CAST(NULL AS VARCHAR) AS match_type, CAST(NULL AS DOUBLE) AS confidence_score,
       CAST(NULL AS VARCHAR) AS unmatch_reason
FROM listing
"""

VALIDATED_LOOKUP_REQUESTS_SQL = f"""
WITH one AS (
    SELECT request_id, any_value(received_at) AS received_at, any_value(body) AS body
    FROM lookup_request GROUP BY request_id
), checked AS (
    SELECT request_id, received_at, body,
           CASE WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'invalid json'
                WHEN json_type(body, '$.raw_address') IS NULL OR json_type(body, '$.raw_address') = 'NULL'
                    THEN 'missing raw_address'
                WHEN json_type(body, '$.raw_address') <> 'VARCHAR' THEN 'raw_address not a string'
                WHEN regexp_replace(json_extract_string(body, '$.raw_address'), '^{_WS}+|{_WS}+$', '', 'g') = ''
                    THEN 'empty raw_address'
           END AS error
    FROM one
)
SELECT request_id, received_at,
       CASE WHEN error IS NULL THEN json_extract_string(body, '$.raw_address') END AS raw_address,
       error, CAST(CASE WHEN error IS NOT NULL THEN 400 END AS INTEGER) AS status_code
FROM checked
"""

DISTINCT_ADDRESSES_PER_ZIP_SQL = f"""
WITH lines AS (
    SELECT zip_code AS zip,
           regexp_replace(regexp_replace(lower(address_line_1), '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g') AS addr
    FROM listing
    WHERE zip_code IS NOT NULL AND zip_code <> '' AND address_line_1 IS NOT NULL
)
SELECT zip, CAST(count(DISTINCT addr) AS DOUBLE) AS est_distinct, count(*) AS rows
FROM lines
WHERE addr <> ''
GROUP BY zip
"""

# Exact shares; every line at or above one percent of all rows (blank lines count in the total).
HEAVY_HITTER_ADDRESSES_SQL = f"""
WITH lines AS (
    SELECT regexp_replace(address_line_1, '^{_WS}+|{_WS}+$', '', 'g') AS line FROM listing
), total AS (
    SELECT count(*) AS n FROM lines
)
SELECT line AS address_line_1, CAST(count(*) AS DOUBLE) / (SELECT n FROM total) AS est_share
FROM lines
WHERE line IS NOT NULL AND line <> ''
GROUP BY line
HAVING CAST(count(*) AS DOUBLE) / (SELECT n FROM total) >= 0.01
"""

"""Jobs over the canonical address list: keys, profiles, duplicates, pages and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.phonetic import metaphone, soundex_full
from ..operators import profiles
from ..operators.match_index import refresh_index
from ..schema import CANONICAL_SCHEMA
from ..session import run_dir
from ..sources.tables import POS, read_parquet, table_path
from .matching import canonical


def soundex_full_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-address soundex key (house number included) of every canonical row with an address."""
    can = canonical(spark, data_dir)
    return can.where(F.col("address").isNotNull()).select("address_id", "address",
                                                          soundex_full(F.col("address")).alias("soundex_key"))


def canonical_block_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every 10-character fuzzy block of the canonical list."""
    return profiles.block_profile(canonical(spark, data_dir))


def canonical_soundex_block_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and share of every full-address soundex block."""
    return profiles.key_block_profile(canonical(spark, data_dir), "soundex_key", soundex_full(F.col("address")))


def metaphone_block_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and share of every whole-address metaphone block."""
    return profiles.key_block_profile(canonical(spark, data_dir), "metaphone_key", metaphone(F.col("address")))


def canonical_duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts held by several households and the id an exact match returns for them."""
    return profiles.duplicate_addresses(canonical(spark, data_dir))


def build_match_index(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Each distinct canonical address with its lowest id, block, trigrams and phonetic keys, stored for matching.

    Called again with the same ``run``, it brings the stored index up to date with the list as it is then. Lookup streams
    keep such an index; batches take one as ``operators.lookup.answer(..., index=...)``.
    """
    return refresh_index(spark, canonical(spark, data_dir), run_dir(spark, "match_index", run)).addresses


def canonical_page(spark: SparkSession, data_dir: str, offset: int = 0, size: int = 5000) -> DataFrame:
    """One page of the list ordered by address_id."""
    return profiles.page(canonical(spark, data_dir), offset, size)


def canonical_phonetic_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows still lacking phonetic keys: the work left for the key-filling job."""
    return profiles.key_coverage(canonical(spark, data_dir))


def canonical_unit_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical unit numbers the matcher accepts or rejects."""
    return profiles.unit_validity(canonical(spark, data_dir))


def assign_canonical_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense surrogate key by input position, as a load of a key-less source would assign."""
    schema = CANONICAL_SCHEMA
    ordered = read_parquet(spark, table_path(data_dir, "canonical_address"), schema, ordered=True)
    return profiles.assign_ids(ordered.select("hhid", "address", POS), POS)


def canonical_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct texts in one block with trigram similarity above 0.7."""
    return profiles.near_duplicate_pairs(canonical(spark, data_dir), 0.7)


def canonical_address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of near-duplicate canonical texts."""
    return profiles.address_clusters(canonical(spark, data_dir), 0.7)


def soundex_similar_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most Indel-similar other text in each text's soundex block (ratio at least 70)."""
    return profiles.soundex_similar(canonical(spark, data_dir), 70.0)


# ---- reference SQL (standard SQL with DuckDB functions) over the table views, one per job -------------------

LOADED_CANONICAL_ADDRESSES_SQL = """
SELECT address_id, hhid, fname, mname, lname, suffix, address, house, predir, street, strtype, postdir,
       apttype, aptnbr, city, state, zip, latitude, longitude, homeownercd, metaphone_key, soundex_key
FROM canonical_address
"""

CANONICAL_BLOCK_PROFILE_SQL = """
SELECT substr(address, 1, 10) AS block_key, count(*) AS rows, count(DISTINCT address) AS addresses,
       min(address_id) AS min_address_id, count(*) * count(*) AS pair_rows
FROM canonical_address
WHERE address IS NOT NULL
GROUP BY substr(address, 1, 10)
"""

CANONICAL_DUPLICATE_ADDRESSES_SQL = """
SELECT address, count(*) AS households, min(address_id) AS resolved_address_id, count(DISTINCT hhid) AS distinct_hhid
FROM canonical_address
WHERE address IS NOT NULL
GROUP BY address
HAVING count(*) >= 2
"""

FIRST_CANONICAL_PAGE_SQL = """
SELECT address_id, address, metaphone_key, soundex_key
FROM canonical_address
ORDER BY address_id
LIMIT 5000 OFFSET 0
"""

PHONETIC_KEY_COVERAGE_SQL = """
SELECT count(*) AS rows,
       count(address) AS with_address,
       count(*) FILTER (WHERE address IS NOT NULL AND metaphone_key IS NULL) AS missing_metaphone,
       count(*) FILTER (WHERE address IS NOT NULL AND soundex_key IS NULL) AS missing_soundex,
       count(*) FILTER (WHERE address IS NOT NULL AND (metaphone_key IS NULL OR soundex_key IS NULL)) AS missing_any
FROM canonical_address
"""

CANONICAL_UNIT_VALIDITY_SQL = r"""
SELECT address_id, aptnbr, regexp_replace(aptnbr, '[^\p{L}\p{N}]', '', 'g') AS unit_clean,
       regexp_full_match(aptnbr, '\p{Nd}+') OR (regexp_matches(aptnbr, '\p{L}') AND regexp_matches(aptnbr, '\p{Nd}'))
           AS valid
FROM canonical_address
WHERE aptnbr IS NOT NULL
"""

# Full-address soundex in SQL: code every later character (H/W removed, other non-codes as '.'),
# put the first character's own code in front, collapse runs of one code, drop the clearing dots.
_SOUNDEX_KEYED = """
WITH upper_text AS (
    SELECT address_id, address, upper(address) AS u FROM canonical_address WHERE address IS NOT NULL
), coded AS (
    SELECT address_id, address, u,
           CASE WHEN regexp_matches(substr(u, 1, 1), '^[BCDFGJKLMNPQRSTVXZ]$')
                THEN translate(substr(u, 1, 1), 'BFPVCGJKQSXZDTLMNR', '111122222222334556') ELSE '.' END
           || translate(regexp_replace(regexp_replace(substr(u, 2), '[^BCDFGJKLMNPQRSTVXZHW]', '.', 'g'), '[HW]', '', 'g'),
                        'BFPVCGJKQSXZDTLMNR', '111122222222334556') AS seq
    FROM upper_text
), collapsed AS (
    SELECT address_id, address, u,
           replace(substr(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
               seq, '1+', '1', 'g'), '2+', '2', 'g'), '3+', '3', 'g'), '4+', '4', 'g'), '5+', '5', 'g'), '6+', '6', 'g'),
               2), '.', '') AS codes
    FROM coded
), keyed AS (
    SELECT address_id, address,
           CASE WHEN u = '' THEN '' ELSE substr(u, 1, 1) || rpad(substr(codes, 1, 3), 3, '0') END AS soundex_key
    FROM collapsed
)
"""

SOUNDEX_FULL_KEYS_SQL = _SOUNDEX_KEYED + "SELECT address_id, address, soundex_key FROM keyed"

SOUNDEX_BLOCK_PROFILE_SQL = _SOUNDEX_KEYED + """
SELECT soundex_key, count(*) AS rows, count(DISTINCT address) AS addresses,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM keyed WHERE address <> '') AS share
FROM keyed
WHERE address <> ''
GROUP BY soundex_key
"""

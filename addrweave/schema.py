"""Fixed schemas of the tables the matcher reads and writes.

Every reader in the package applies one of these explicitly, so no job ever
infers types from data, and a source whose columns differ is aligned by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()

# Canonical household address list: 22 columns in table order.
CANONICAL_COLUMNS: list[tuple[str, T.DataType]] = [
    ("address_id", L), ("hhid", S), ("fname", S), ("mname", S), ("lname", S), ("suffix", S),
    ("address", S), ("house", S), ("predir", S), ("street", S), ("strtype", S), ("postdir", S),
    ("apttype", S), ("aptnbr", S), ("city", S), ("state", S), ("zip", S),
    ("latitude", D), ("longitude", D), ("homeownercd", S), ("metaphone_key", S), ("soundex_key", S),
]
CANONICAL_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CANONICAL_COLUMNS])

# Raw listing export: 31 columns in file order. Numbers arrive as double (NaN when empty).
LISTING_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", S), ("status", S), ("price", D), ("bedrooms", D), ("bathrooms", D), ("square_feet", D),
    ("address_line_1", S), ("address_line_2", S), ("city", S), ("state", S), ("zip_code", S),
    ("property_type", S), ("year_built", D), ("presented_by", S), ("brokered_by", S),
    ("presented_by_mobile", S), ("mls", S), ("listing_office_id", S), ("listing_agent_id", S),
    ("created_at", S), ("updated_at", S), ("open_house", S), ("latitude", D), ("longitude", D),
    ("email", S), ("list_date", S), ("pending_date", S), ("presented_by_first_name", S),
    ("presented_by_last_name", S), ("presented_by_middle_name", S), ("presented_by_suffix", S),
]
LISTING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LISTING_COLUMNS])
LISTING_NAMES = [n for n, _ in LISTING_COLUMNS]

# Later landings carry the listing columns plus where and when they landed.
DELTA_SCHEMA = T.StructType(
    list(LISTING_SCHEMA.fields)
    + [T.StructField("source_file", S, True), T.StructField("landed_at", T.TimestampNTZType(), True)]
)

# Single-address lookup requests as delivered by the front end.
REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", S, True),
    T.StructField("received_at", T.TimestampNTZType(), True),
    T.StructField("body", S, True),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", S, True),
    T.StructField("responded_at", T.TimestampNTZType(), True),
])

# Typed listings table: the loaded form of the raw export plus the point text.
DEC_PRICE = T.DecimalType(15, 2)
DEC_NUM = T.DecimalType(18, 4)
TYPED_LISTING_TYPES: dict[str, T.DataType] = {
    "price": DEC_PRICE, "bedrooms": DEC_NUM, "bathrooms": DEC_NUM, "square_feet": DEC_NUM,
    "year_built": DEC_NUM, "created_at": T.TimestampType(), "updated_at": T.TimestampType(),
    "list_date": T.DateType(), "pending_date": T.DateType(), "latitude": D, "longitude": D,
}

# Columns the matching run adds to the listings table, in the order they are added.
MATCH_COLUMNS: list[tuple[str, T.DataType]] = [
    ("parsed_street_number", S), ("parsed_street_name", S), ("parsed_street_suffix", S),
    ("parsed_pre_directional", S), ("parsed_unit", S), ("parsed_zip", S), ("normalized_address", S),
    ("matched_address_id", L), ("match_type", S), ("confidence_score", D), ("unmatch_reason", S),
]

# Upper bounds of the text columns of the listings table (characters), in table order.
LISTING_TEXT_BOUNDS: list[tuple[str, int]] = [
    ("id", 255), ("status", 50), ("address_line_1", 255), ("address_line_2", 255), ("city", 100),
    ("state", 100), ("zip_code", 20), ("property_type", 50), ("presented_by_mobile", 50), ("mls", 100),
    ("listing_office_id", 255), ("listing_agent_id", 255), ("email", 255),
    ("presented_by_first_name", 100), ("presented_by_last_name", 100),
    ("presented_by_middle_name", 100), ("presented_by_suffix", 10),
]

# Match types written by the three tiers.
EXACT = "exact"
FUZZY = "fuzzy_prefix_block"
PHONETIC = "phonetic"

# Final reasons a listing stays unmatched.
REASON_EMPTY = "empty address"
REASON_NO_EXACT = "no exact match found"
REASON_NO_PHONETIC = "no phonetic match found"

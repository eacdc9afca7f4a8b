"""Parse every listing's address into components and one normalised text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.address import full_address, with_parsed
from ..functions.tagger import PARTS, Tagger
from ..sources.tables import materialize, spread
from ..schema import REASON_EMPTY
from .tagging import tag_texts

# Listing column -> parsed field it is filled from.
PARSED_COLUMNS = {
    "parsed_street_number": "street_number",
    "parsed_street_name": "street_name",
    "parsed_street_suffix": "street_type",
    "parsed_pre_directional": "pre_directional",
    "parsed_unit": "unit",
    "normalized_address": "normalized_address",
}


def parse_texts(texts: DataFrame, raw: str = "raw_address", tagger: Tagger | None = None) -> DataFrame:
    """Each distinct value of text column ``raw`` with its six parsed columns, parsed once, with the trained ``tagger`` if there is one.

    Listings repeat their addresses heavily (one building can hold a tenth of all rows), so
    the parse runs on distinct texts only; the result is written once as a table.
    """
    distinct = spread(texts.select(F.col(raw)).where(F.col(raw).isNotNull()).distinct(), raw)
    if tagger is None:
        parsed = with_parsed(distinct, raw, "_p")
    else:
        tagged = materialize(distinct.join(tag_texts(distinct, tagger, raw), raw, "left").fillna("", list(PARTS)), "tagged_texts")
        parsed = with_parsed(tagged, raw, "_p", PARTS)
    flat = parsed.select(raw, *[F.col(f"_p.{f}").alias(c) for c, f in PARSED_COLUMNS.items()])
    return materialize(flat, "parsed_texts")


def parse_listing_texts(df: DataFrame, tagger: Tagger | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows, texts): every row with ``raw_address``, parsed columns and ``parse_reason``; and the parsed distinct texts.

    Both lines null or empty: every parsed column is '' and the reason is 'empty address'.
    White-space-only text parses to '' with no reason (it later fails every tier).
    """
    raw = full_address(F.col("address_line_1"), F.col("address_line_2"))
    drop = [c for c in (*PARSED_COLUMNS, "raw_address", "parse_reason") if c in df.columns]
    staged = df.drop(*drop).withColumn("raw_address", raw)
    texts = parse_texts(staged, tagger=tagger)
    joined = staged.join(texts, "raw_address", "left")
    empty = F.col("raw_address") == ""
    cols = [F.when(empty, F.lit("")).otherwise(F.col(c)).alias(c) for c in PARSED_COLUMNS]
    rows = joined.select(*[c for c in staged.columns], *cols,
                         F.when(empty, F.lit(REASON_EMPTY)).alias("parse_reason"))
    return rows, texts


def parse_listings(df: DataFrame) -> DataFrame:
    """Add ``raw_address`` (joined lines), the six parsed columns and ``parse_reason`` to every row."""
    return parse_listing_texts(df)[0]


def needs_parse(df: DataFrame) -> DataFrame:
    """Rows whose parse is not done yet: any parsed number, name or unit column still null."""
    return df.where(F.col("parsed_street_number").isNull() | F.col("parsed_street_name").isNull()
                    | F.col("parsed_unit").isNull())

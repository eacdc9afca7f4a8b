"""Typed loads of the canonical list and the listing export, and their quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import midnight_utc, parse_mdy
from ..schema import (DEC_NUM, DEC_PRICE, LISTING_NAMES, LISTING_TEXT_BOUNDS, MATCH_COLUMNS)
from ..sources.tables import POS
from .order import first_per_key


def nan_to_null(c: Column) -> Column:
    """Null for NaN (and null) doubles."""
    return F.when(~F.isnan(c), c)


def known_values(columns: list[str], schema: T.StructType) -> list[Column]:
    """The columns with NaN as null in those of numbers, as both mean a missing value there."""
    return [nan_to_null(F.col(c)).alias(c) if isinstance(schema[c].dataType, (T.DoubleType, T.FloatType)) else F.col(c) for c in columns]


def to_decimal(c: Column, dtype) -> Column:
    """Decimal from a double's shortest decimal text, rounded half up; null for NaN or overflow."""
    return F.when(~F.isnan(c), c.cast("string").try_cast(dtype))


def number_text(c: Column) -> Column:
    """Shortest decimal text of a double, without exponent (``-73.95``, ``0.0``, ``0.00001``).

    Spark writes the shortest digits too but switches to ``1.0E-5`` style below 0.001 and from
    10^7 on; those values go through an exact decimal and lose their trailing zeros instead.
    """
    plain = c.cast("string")
    exact = F.regexp_replace(c.cast("decimal(38,18)").cast("string"), r"(\.\d*?[1-9])0+$|\.0+$", "$1")
    return F.when(plain.contains("E"), exact).otherwise(plain)


def point_text(lat: Column, lon: Column) -> Column:
    """``SRID=4326;POINT(lon lat)`` when both coordinates are known."""
    return F.when(lat.isNotNull() & lon.isNotNull(),
                  F.concat(F.lit("SRID=4326;POINT("), number_text(lon), F.lit(" "), number_text(lat), F.lit(")")))


def type_listings(raw: DataFrame) -> DataFrame:
    """Typed projection of raw listing columns (same order) plus ``geog``."""
    lat = nan_to_null(F.col("latitude"))
    lon = nan_to_null(F.col("longitude"))
    cols = []
    for name in LISTING_NAMES:
        c = F.col(name)
        if name == "price":
            c = to_decimal(c, DEC_PRICE)
        elif name in ("bedrooms", "bathrooms", "square_feet", "year_built"):
            c = to_decimal(c, DEC_NUM)
        elif name in ("created_at", "updated_at"):
            c = midnight_utc(parse_mdy(c))
        elif name in ("list_date", "pending_date"):
            c = parse_mdy(c)
        elif name == "latitude":
            c = lat
        elif name == "longitude":
            c = lon
        cols.append(c.alias(name))
    extra = [c for c in raw.columns if c not in LISTING_NAMES]
    return raw.select(*cols, point_text(lat, lon).alias("geog"), *extra)


def first_listing_per_id(raw_ordered: DataFrame) -> DataFrame:
    """Insert-ignore within one load: the first row (by ``POS``) of every non-null id."""
    return first_per_key(raw_ordered, "id", POS)


def load_listings(raw_ordered: DataFrame, loaded_ids: DataFrame | None = None) -> DataFrame:
    """Typed listings table: first row per non-null id, ids already loaded skipped.

    ``raw_ordered`` carries ``POS``; ``loaded_ids`` (one column ``id``) lists ids an
    earlier load already wrote, which this load must not insert again.
    """
    first = first_listing_per_id(raw_ordered)
    if loaded_ids is not None:
        first = first.join(loaded_ids.select("id").distinct(), "id", "left_anti")
    return type_listings(first.drop(POS))


def price_out_of_range(price: Column) -> Column:
    """Non-NaN price whose absolute value, rounded to cents, needs more than 13 integer digits."""
    cents = F.abs(price).cast("string").try_cast("decimal(38,2)")
    return (~F.isnan(price)) & price.isNotNull() & (cents.isNull() | (cents >= F.lit(10 ** 13)))


def validate_listings(raw_ordered: DataFrame) -> DataFrame:
    """One row per input row with ``row_no`` (1-based), ``id`` and the first failing check.

    Checks, in order: null id; duplicate id (an earlier row has the same id);
    price out of range; a text column longer than its bound (first in table order).
    """
    firsts = (raw_ordered.where(F.col("id").isNotNull())
              .groupBy("id").agg(F.min(POS).alias("_first_pos")))
    j = raw_ordered.join(firsts, "id", "left")
    too_long = None
    for name, bound in reversed(LISTING_TEXT_BOUNDS):
        too_long = F.when(F.length(F.col(name)) > bound, F.lit(f"too long: {name}")).otherwise(
            too_long if too_long is not None else F.lit(None).cast("string"))
    reason = (F.when(F.col("id").isNull(), F.lit("null id"))
              .when(F.col(POS) != F.col("_first_pos"), F.lit("duplicate id"))
              .when(price_out_of_range(F.col("price")), F.lit("price out of range"))
              .otherwise(too_long))
    rest = [c for c in raw_ordered.columns if c != "id"]
    return j.select((F.col(POS) + 1).alias("row_no"), "id", reason.alias("reason"), *rest)


def add_match_columns(df: DataFrame) -> DataFrame:
    """Add each parse/match column the table lacks as a typed null; existing columns are kept."""
    out = df
    for name, dtype in MATCH_COLUMNS:
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast(dtype))
    return out


def add_match_columns_in_place(spark, table: str) -> list[str]:
    """``ALTER TABLE ... ADD COLUMNS`` for the parse/match columns catalog table ``table`` lacks.

    Only metadata changes: existing data files are not rewritten and read the new
    columns as null. Returns the names added (none when applied a second time).
    """
    have = {f.name for f in spark.table(table).schema.fields}
    missing = [(n, t) for n, t in MATCH_COLUMNS if n not in have]
    if missing:
        cols = ", ".join(f"`{n}` {t.simpleString()}" for n, t in missing)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    return [n for n, _ in missing]


def reset_match_columns(df: DataFrame) -> DataFrame:
    """Raw columns unchanged, every parse/match column present and null."""
    keep = [c for c in df.columns if c not in {n for n, _ in MATCH_COLUMNS}]
    return df.select(*keep, *[F.lit(None).cast(t).alias(n) for n, t in MATCH_COLUMNS])

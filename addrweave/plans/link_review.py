"""Reviews of stored matching results: changes between runs, precision, distance and price history.

Each job takes (spark, folder of NAME.parquet tables).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_mdy
from ..functions.text import is_blank, strip_ws
from ..operators.order import first_per_key
from ..sources.tables import POS, table_path
from .matching import canonical, raw_listings

EARTH_RADIUS_KM = 6371.0
FAR_KM = 1.0


def stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored match rows, copies once, a NaN score as null."""
    rows = spark.read.parquet(table_path(data_dir, "match_result")).select(
        "run", "transaction_id", "matched_address_id", "match_type", "confidence_score")
    return rows.withColumn("confidence_score", F.nanvl("confidence_score", F.lit(None).cast("double"))).distinct()


def match_changes_between_runs(spark: SparkSession, data_dir: str, before: str = "current", after: str = "candidate") -> DataFrame:
    """Listings whose address, match type or score differs between two runs; a listing missing from one has nulls there."""
    results = stored_results(spark, data_dir)

    def side(run: str, name: str) -> DataFrame:
        return results.where(F.col("run") == run).select(
            "transaction_id", F.col("matched_address_id").alias(f"{name}_address_id"),
            F.col("match_type").alias(f"{name}_match_type"), F.col("confidence_score").alias(f"{name}_confidence"))

    old, new = F.col("current_address_id"), F.col("candidate_address_id")
    same = F.lit(True)
    for c in ("address_id", "match_type", "confidence"):
        same &= F.col(f"current_{c}").eqNullSafe(F.col(f"candidate_{c}"))
    change = (F.when(old.isNull() & new.isNotNull(), "gained").when(old.isNotNull() & new.isNull(), "lost")
              .when(old != new, "moved").otherwise("rescored"))
    return (side(before, "current").join(side(after, "candidate"), "transaction_id", "full").where(~same)
            .select("transaction_id", change.alias("change"), "current_address_id", "candidate_address_id", "current_match_type",
                    "candidate_match_type", "current_confidence", "candidate_confidence"))


def match_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, and per match type in it: links of listings whose address is known, how many are right, precision and recall.

    A link is right if it names the known household or another one at the same address and zip.
    """
    results = stored_results(spark, data_dir)
    truth = spark.read.parquet(table_path(data_dir, "true_link"))
    places = canonical(spark, data_dir).select("address_id", F.struct("zip", F.lower(F.trim("address")).alias("address")).alias("place")).where(
        "place.zip is not null and place.address is not null")
    known = truth.join(places, "address_id", "left").select("transaction_id", F.col("address_id").alias("true_id"), F.col("place").alias("true_place"))
    links = (results.where("matched_address_id is not null").join(known, "transaction_id")
             .join(places.withColumnRenamed("address_id", "matched_address_id"), "matched_address_id", "left"))
    right = F.coalesce((F.col("matched_address_id") == F.col("true_id")) | (F.col("place") == F.col("true_place")), F.lit(False))
    counts = [F.count(F.lit(1)).alias("links"), F.count_if(right).alias("right_links")]
    every = results.select("run").distinct().join(links.groupBy("run").agg(*counts), "run", "left").fillna(0, ["links", "right_links"])
    by_type = links.where("match_type is not null").groupBy("run", "match_type").agg(*counts)
    total = truth.agg(F.count("address_id").alias("_known"))
    return (every.select("run", F.lit("all").alias("match_type"), "links", "right_links").unionByName(by_type)
            .join(F.broadcast(total))
            .select("run", "match_type", "links", "right_links", F.try_divide("right_links", "links").alias("precision"),
                    F.try_divide("right_links", "_known").alias("recall")))


def _first_listings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """First listing row of each id, with some of its columns."""
    return first_per_key(raw_listings(spark, data_dir), "id", POS).select(F.col("id").alias("transaction_id"), *columns)


def _current_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_results(spark, data_dir).where("run = 'current' and matched_address_id is not null").drop("run")


def _position(latitude: Column, longitude: Column) -> Column:
    """Both angles in radians; null for impossible ones and for 0/0, which stands for unknown."""
    known = latitude.between(-90, 90) & longitude.between(-180, 180) & ((latitude != 0) | (longitude != 0))
    return F.when(known, F.struct(F.radians(latitude).alias("lat"), F.radians(longitude).alias("lon")))


def distant_match_report(spark: SparkSession, data_dir: str, far_km: float = FAR_KM) -> DataFrame:
    """Links of the current run whose listing lies more than ``far_km`` from its address, by great-circle distance."""
    at = _position(F.col("latitude"), F.col("longitude"))
    listings = _first_listings(spark, data_dir, at.alias("a"))
    places = canonical(spark, data_dir).select(F.col("address_id").alias("matched_address_id"), at.alias("b"))
    half = lambda x: F.pow(F.sin(x / 2), F.lit(2.0))
    chord = half(F.col("a.lat") - F.col("b.lat")) + F.cos("a.lat") * F.cos("b.lat") * half(F.col("a.lon") - F.col("b.lon"))
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    return (_current_links(spark, data_dir).join(listings, "transaction_id").join(places, "matched_address_id").where("a is not null and b is not null")
            .select("transaction_id", "matched_address_id", "match_type", "confidence_score", distance.alias("distance_km"))
            .where(F.col("distance_km") > far_km))


def address_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked listings of each address by listing date, each with its price change since the one before."""
    price = F.nanvl("price", F.lit(None).cast("double"))
    listings = _first_listings(spark, data_dir, parse_mdy(F.col("list_date")).alias("list_date"), price.alias("price")).where("list_date is not null")
    order = Window.partitionBy("matched_address_id").orderBy("list_date", "transaction_id")
    return (_current_links(spark, data_dir).join(listings, "transaction_id")
            .select("matched_address_id", F.row_number().over(order).cast("bigint").alias("seq"), "transaction_id", "list_date", "price",
                    F.lag("price").over(order).alias("previous_price"))
            .withColumn("price_change", F.col("price") - F.col("previous_price")))


def households_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households whose home is on the market: active listings linked to it in the current run, and since when it is listed.

    A link names one household but means the home, so it counts for all households at the same address and zip.
    Rows without an address or zip stand for themselves.
    """
    placed = ~is_blank(F.col("address")) & ~is_blank(F.col("zip"))
    home = {"_address": F.when(placed, F.lower(strip_ws(F.col("address")))).otherwise(""), "_zip": F.when(placed, F.col("zip")).otherwise(""),
            "_alone": F.when(placed, F.lit(-1)).otherwise(F.col("address_id"))}
    households = canonical(spark, data_dir).select("address_id", "hhid", "homeownercd", *[c.alias(n) for n, c in home.items()])
    active = _first_listings(spark, data_dir, "status", parse_mdy(F.col("list_date")).alias("listed")).where(F.lower(strip_ws(F.col("status"))) == "active")
    # Counted per home before they meet its households, of which a large building has many.
    homes = (_current_links(spark, data_dir).select("transaction_id", F.col("matched_address_id").alias("address_id")).join(active, "transaction_id")
             .join(households.drop("hhid", "homeownercd"), "address_id").groupBy(*home).agg(F.count("*").alias("listings"), F.min("listed").alias("listed_since")))
    return households.join(homes, list(home)).select("address_id", "hhid", "homeownercd", "listings", "listed_since")

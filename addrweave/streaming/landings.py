"""Streaming jobs over landing files of listings: insert-ignore loading and matching as files arrive.

Loaded ids live in the listings table itself (a per-batch sink), never in stream
state, so the state stays bounded however many ids are loaded. Each micro-batch
keeps the first row of every id by (source_file, position in file), drops ids
the table already holds from earlier batches, and writes its own batch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest
from ..operators.delta import DELTA_VIEW
from ..operators.match_index import refresh_index
from ..operators.order import first_per_key
from ..operators.waterfall import run_listing_waterfall
from ..schema import DELTA_SCHEMA, LISTING_NAMES
from ..sources.tables import stored, temporary_tables
from .common import FILE, ROW, read_sink, read_stream, run_available, write_batch


def _first_landed(batch: DataFrame, known_ids: DataFrame) -> DataFrame:
    fresh = batch.where(F.col("id").isNotNull()).join(known_ids, "id", "left_anti")
    ordered = fresh.withColumn("_order", F.struct(F.col("source_file"), F.col(FILE), F.col(ROW)))
    return first_per_key(ordered, "id", "_order").drop("_order")


def stream_landings(spark: SparkSession, base: DataFrame, source: str, out: str,
                    max_files: int | None = None) -> DataFrame:
    """Listings table after streaming the landing files of ``source`` into it with insert-ignore.

    ``base`` is the already loaded table (columns of ``DELTA_VIEW``), written once as batch -1.
    """
    table = f"{out}/listings"
    if stored(spark, f"{table}/batch=-1") is None:
        write_batch(base.select(*DELTA_VIEW), table, -1)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        have = read_sink(spark, table, base.select(*DELTA_VIEW).schema, exclude_batch=batch_id).select("id")
        new = _first_landed(batch, have).withColumn("origin", F.col("source_file"))
        write_batch(new.select(*DELTA_VIEW), table, batch_id)

    stream = read_stream(spark, source, DELTA_SCHEMA, max_files)
    run_available(stream.writeStream.foreachBatch(per_batch), f"{out}/checkpoint")
    return spark.read.parquet(table).select(*DELTA_VIEW)


def stream_match_landings(spark: SparkSession, canonical: DataFrame, source: str, out: str,
                          loaded_ids: DataFrame | None = None, max_files: int | None = None) -> DataFrame:
    """Match every newly landed id as its file arrives and append the results.

    Ids in ``loaded_ids`` (the listings table before the landings) and ids matched in an
    earlier micro-batch are skipped, as the insert-ignore load skips them.
    """
    results = f"{out}/matches"
    known = f"{out}/loaded_ids"
    if loaded_ids is not None and stored(spark, known) is None:
        loaded_ids.select("id").write.mode("overwrite").parquet(known)
    with temporary_tables(spark):
        index = refresh_index(spark, canonical, f"{out}/index")
    schema_probe = spark.createDataFrame([], "id string")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        done = read_sink(spark, results, schema_probe.schema, exclude_batch=batch_id).select("id")
        if loaded_ids is not None:
            done = done.unionByName(spark.read.parquet(known))
        new = _first_landed(batch, done)
        typed = ingest.type_listings(new.select(*LISTING_NAMES, "source_file"))
        with temporary_tables(spark):
            matched = run_listing_waterfall(typed, index=index)
            write_batch(matched.select("id", "source_file", "normalized_address", "matched_address_id", "match_type",
                                       "confidence_score", "unmatch_reason"), results, batch_id)

    stream = read_stream(spark, source, DELTA_SCHEMA, max_files)
    run_available(stream.writeStream.foreachBatch(per_batch), f"{out}/checkpoint")
    return spark.read.parquet(results).drop("batch")

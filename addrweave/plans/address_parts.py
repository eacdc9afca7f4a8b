"""Trains the address tagger and tags listings with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.address import full_address
from ..operators.tagging import accuracy, learn_tagger, store_tagger, stored_tagger, tag_texts
from ..session import run_dir
from ..sources.tables import stored, write_table
from .matching import canonical, raw_listings


def train_address_tagger(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """The words of every distinct listing address that state its number, directional, street, type and unit.

    The tagger learns from the parts of the canonical list, typed as listings are. It is stored, with the share of
    right parts on streets kept out of training; called again with the same ``run``, the stored one is used. The waterfall takes
    it as well (``operators.waterfall.run_listing_waterfall``).
    """
    out = run_dir(spark, "address_tagger", run)
    if stored(spark, f"{out}/accuracy") is None:
        tagger, kept_out = learn_tagger(canonical(spark, data_dir))
        store_tagger(spark, tagger, f"{out}/tagger")
        shares = [(part, share, len(kept_out)) for part, share in accuracy(tagger, kept_out).items()]
        write_table(spark.createDataFrame(shares, "part string, right double, lines int"), f"{out}/accuracy")
    raw = full_address(F.col("address_line_1"), F.col("address_line_2")).alias("raw_address")
    return tag_texts(raw_listings(spark, data_dir).select(raw), stored_tagger(spark, f"{out}/tagger"))

"""Turns raw documents into token ids for training: one stage after another, each over all that the last one kept.

A stage takes (spark, docs, tables folder) and returns a DataFrame. ``run`` writes each result as Parquet
and reads it back for the next stage, so a lost executor costs one stage's tasks at most. All stages but
the last keep the columns of ``documents``. Null texts count as empty, ids may be null or repeated, an empty
table stays empty, and columns of any other name in ``docs`` pass through untouched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from addrweave.llm import mixing, pii, quality_model, simhash
from addrweave.llm.bpe import Tokenizer
from addrweave.llm.queries import TOKENIZER_FILE
from addrweave.sources.tables import materialize, table_path

#: Documents below this quality score go.
LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality trees, grown from the labelled ones, don't reject."""
    model = quality_model.fit(docs, spark.read.parquet(table_path(tables, "labels")))
    return docs.where(quality_model.quality_score(model, "text") >= LEAST_QUALITY)


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document whole, its text, and a key of two hashes of its id and text: ids may be null or repeated."""
    key = F.struct(F.xxhash64("doc_id", "text").alias("first"), F.xxhash64("text", "doc_id").alias("second"))
    return docs.select(F.struct("*").alias("doc"), key.alias("key"), "text", "source")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies, the same one in every run."""
    rows = _keyed(docs).withColumn("node", F.col("key")["first"])
    kept = simhash.near_duplicates(rows, "node").where("node = component_id").select("node").distinct()
    return rows.join(kept, "node", "left_semi").dropDuplicates(["key"]).select("doc.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The same documents with the kind of each piece of personal data in its place; ``n_chars`` follows the text."""
    rows = _keyed(docs)
    found = pii.found_spans(rows, "key").where(F.size("spans") > 0).select("key", "spans").dropDuplicates(["key"])
    hidden = F.col("spans").isNotNull()
    changed = {"text": pii.redacted(F.col("doc")["text"], F.col("spans"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(changed["text"]).cast(docs.schema["n_chars"].dataType)
    return rows.join(found, "key", "left").select(*[
        F.when(hidden, changed[c]).otherwise(F.col("doc")[c]).alias(c) if c in changed else F.col("doc")[c].alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; those not taken go.

    What the mix takes of a document beyond whole ones adds up within its source, and as many of these
    documents, by key, go in whole as come closest to that sum: a source misses its target by half a document at most.
    """
    rows = _keyed(docs).withColumn("place", F.struct("source", "key"))
    whole = F.floor(F.col("taken") / F.col("size")).cast("int")
    taken = materialize(mixing.mixed(rows, "place").where("taken > 0").groupBy("place").agg(F.max("size").alias("size"), F.max("taken").alias("taken"))
                        .select("place", "size", whole.alias("copies"), (F.col("taken") % F.col("size")).alias("rest")), "taken")
    # Only the ends of each shard's share are cut, a few documents in thousands.
    source = Window.partitionBy("place.source")
    filled = F.sum("size").over(source.orderBy("place.key").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    cut = taken.where("rest > 0").select("place", (F.col("copies") + (filled <= F.sum("rest").over(source)).cast("int")).alias("copies"))
    copies = taken.where("rest = 0").select("place", "copies").union(cut).where("copies > 0").select("place.key", "copies")
    return rows.join(copies, "key").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Key, source and token ids of each document: packed little-endian unsigned 32-bit integers, and their number."""
    tokenizer = Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    encoded = docs.select("doc_id", "source", tokenizer.encode("text").alias("ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of the documents that all stages keep."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), "pipeline")
    return docs

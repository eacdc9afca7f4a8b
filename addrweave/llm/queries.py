"""The operators applied to a folder of tables, with the parameters meant for production.

Each function takes the session and the folder of NAME.parquet tables and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from . import ann, lm, mixing, packing, pii, quality_model, quality_rules, simhash, toxicity, url_filter
from .bpe import Tokenizer
from .byte_tokens import token_ids
from .text import labelled_sample

#: Tokenizer file that documents are encoded with, in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "word_bpe_49k.json"
#: Tokenizer file and end id of the sequences that documents are packed into, and what such a sequence holds at most.
PACKED_TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 1
SEQUENCE = packing.Limits(tokens=2048, segments=256, loss=2048)


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "documents"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every text encoded to token ids and decoded again, as counts and digests of both."""
    tokenizer = Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return _documents(spark, tables).select("doc_id", tokenizer.digest("text").alias("digest")).select("doc_id", "digest.*")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(_documents(spark, tables), shingle=3, radius=2)


def quality_checked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it is kept."""
    return quality_rules.judged(_documents(spark, tables)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document the mix of sources takes."""
    return mixing.mixed(_documents(spark, tables))


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every text under a model of the texts that are not held out."""
    docs, apart = _documents(spark, tables), lm.held_out("doc_id", 7, 2)
    return lm.scored(docs, ~apart).select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


#: From this chance on a text counts as toxic.
TOXIC = 0.4


def _toxicity(docs: DataFrame, labels: DataFrame) -> Column:
    """Chances that a text has insults, has several and is toxic, as learned from the labelled documents."""
    examples = toxicity.with_insults(labelled_sample(docs, labels.select("doc_id", "toxic"), toxicity.SAMPLE_ROWS))
    return toxicity.toxicity_scores(toxicity.fit(examples, ["insulting", "abusive", "toxic"]), "text")


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Chance that every text is toxic, and those that it has insults and has several, which come before it in the chain."""
    docs = _documents(spark, tables)
    chances = docs.select("doc_id", _toxicity(docs, spark.read.parquet(table_path(tables, "labels"))).alias("p"))
    return chances.select("doc_id", F.col("p")[2].alias("score"), (F.col("p")[2] >= TOXIC).cast("int").alias("predicted"),
                          F.col("p")[0].alias("insulting"), F.col("p")[1].alias("abusive"))


def toxicity_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Share of toxic documents per source and language, to review a source before it enters the mix.

    Labels count where they say 0 or 1. All other documents are judged by their text; null and blank ones aren't toxic.
    """
    docs = _documents(spark, tables)
    labels = spark.read.parquet(table_path(tables, "labels")).where("toxic in (0, 1)").select("doc_id", "toxic")
    judged = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False)) & (_toxicity(docs, labels)[2] >= TOXIC)
    told = docs.select("doc_id", "source", "lang").join(labels, "doc_id")
    rest = docs.join(labels, "doc_id", "left_anti").select("source", "lang", F.lit(None).cast("int").alias("label"), judged.cast("int").alias("found"))
    rows = told.select("source", "lang", F.col("toxic").cast("int").alias("label"), F.col("toxic").cast("int").alias("found")).union(rest)
    return (rows.groupBy("source", "lang").agg(F.count("*").alias("documents"), F.count("label").alias("labelled"),
                                               F.coalesce(F.sum("label"), F.lit(0)).alias("labelled_toxic"), F.sum("found").alias("toxic"))
            .withColumn("toxic_share", F.col("toxic") / F.col("documents")))


def quality_scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every text by trees grown from the labelled documents that are not held out."""
    docs, apart = _documents(spark, tables), lm.held_out("doc_id", 5, 0)
    model = quality_model.fit(docs, spark.read.parquet(table_path(tables, "labels")).where(~apart))
    scores = docs.select("doc_id", apart.alias("held_out"), quality_model.quality_score(model, "text").alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def personal_data_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Places of personal data in every text, with counts per kind."""
    spans = pii.found_spans(_documents(spark, tables))
    counts = [pii.count_of(F.col("fixed"), kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return spans.select("doc_id", *counts, F.sha2(pii.span_list(F.col("fixed")), 256).alias("base_sha256"), pii.span_list(F.col("spans")).alias("spans"))


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return url_filter.judged(spark.read.parquet(table_path(tables, "pages")))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = spark.read.parquet(table_path(tables, "embeddings"))
    return ann.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, near=5)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where the tokens of every document lie in the training sequences."""
    encode = token_ids(spark, os.path.join(os.environ["TOKENIZER_DIR"], PACKED_TOKENIZER_FILE), end=END_ID)
    pieces = packing.packed(_documents(spark, tables).select("doc_id", encode("text").alias("ids")), SEQUENCE)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("example_tokens").alias("doc_tokens"),
                         "sequence_id", "offset")

"""Definitions of words shared by the text operators.

A word is a run of characters other than the six ASCII white-space characters, so a no-break
space is part of a word. ``bytes.split()`` splits UTF-8 text at exactly these characters.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = "[ \\x09-\\x0D]+"
SPACES = " \t\n\x0b\x0c\r"


def text_of(column: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Number of words, as long: each word becomes one mark, then the white space goes."""
    marks = F.regexp_replace(text, WORD, "x")
    return F.length(F.translate(marks, SPACES, "")).cast("long")


def words_of(text: Column) -> Column:
    """Array of the words of ``text``."""
    return F.filter(F.split(text, BLANKS), lambda w: w != "")


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text, labels ...) of ``sample`` labelled documents at most, drawn by hash of the key.

    ``labels`` has the key and label columns. Labels without a document are left out. Where documents share
    a key, its labels go with the last of their texts in code-point order, so the bound holds for any table.
    """
    drawn = labels.orderBy(F.xxhash64(key), key).limit(sample).withColumnRenamed(key, "key")
    # The sample has a fixed bound, so it can go to every task.
    texts = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
             .join(F.broadcast(drawn.select("key").distinct()), "key", "left_semi").groupBy("key").agg(F.max("text").alias("text")))
    return materialize(texts.join(F.broadcast(drawn), "key"), "labelled")

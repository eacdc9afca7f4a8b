"""The text functions as SQL functions, so that any statement of the session can call them.

``similarity(a, b)``, ``word_similarity(a, b)``, ``soundex_full(text)``, ``metaphone(text)`` and ``parse_address(text)``
give what the column functions of the same names give. All but ``word_similarity`` are SQL expressions to Spark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .address import parse_address
from .phonetic import metaphone, soundex_full
from .trigram import word_similarity_udf

TRIGRAMS = r"""
CREATE OR REPLACE TEMPORARY FUNCTION trigrams(t STRING) RETURNS ARRAY<STRING> RETURN
    array_distinct(flatten(transform(regexp_extract_all(lower(t), '[\\p{L}\\p{N}]+', 0),
                                     w -> transform(sequence(1, length(w) + 1), i -> substring(concat('  ', w, ' '), i, 3)))))
"""
SIMILARITY = """
CREATE OR REPLACE TEMPORARY FUNCTION similarity(a STRING, b STRING) RETURNS FLOAT RETURN
    CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN
        CAST(coalesce(size(array_intersect(trigrams(a), trigrams(b))) / nullif(size(array_union(trigrams(a), trigrams(b))), 0), 0) AS FLOAT) END
"""


def _as_sql(spark: SparkSession, function: Callable[[Column], Column]) -> str:
    """SQL text of a column function of ``t``; it may not hold lambda functions."""
    plan = spark.createDataFrame([], "t string").select(function(F.col("t")).alias("value"))._jdf.queryExecution().analyzed()
    return plan.expressions().head().child().sql()


def register_functions(spark: SparkSession) -> None:
    """Create the SQL functions in this session, replacing earlier ones."""
    spark.sql(TRIGRAMS)
    spark.sql(SIMILARITY)
    spark.udf.register("word_similarity", word_similarity_udf)
    fields = "STRUCT<street_number STRING, pre_directional STRING, street_name STRING, street_type STRING, unit STRING, normalized_address STRING>"
    for name, function, kind in (("soundex_full", soundex_full, "STRING"), ("metaphone", metaphone, "STRING"), ("parse_address", parse_address, fields)):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(t STRING) RETURNS {kind} RETURN {_as_sql(spark, function)}")

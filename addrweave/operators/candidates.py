"""Pairs of alike texts within a block, with large blocks spread over many tasks.

A few blocks hold most pairs: a building with hundreds of units, or a street written without house
numbers. So the texts of a block are compared within a task (``groups``), and only alike pairs leave it.

Where a block is so large that even its pairs are too many, ``alike_in_blocks`` forms only those that share a
trigram that is rare in the block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.alike import alike_in_groups
from ..functions.trigram import trigram_set
from ..sources.tables import materialize, spread
from .groups import compare_in_groups
from .pairs import PART_ROWS, block_pairs
from .set_join import similar_sets

__all__ = ["CROWDED", "PART_ROWS", "alike_in_blocks", "block_pairs"]

# Texts of the right side in a block from which on pairs are formed by rare trigrams.
CROWDED = 20_000
# Texts of a side in one part of a block, and texts that are handed over together: few, as all of their pairs may be alike.
GROUP_ROWS, BATCH_ROWS = 500, 10_000


def alike_in_blocks(left: DataFrame, right: DataFrame, above: float, a: str, b: str, crowded: int = CROWDED) -> DataFrame:
    """(a, b, similarity): texts of the same block with a trigram similarity over ``above``, each pair once.

    ``left`` has distinct texts ``a`` and their ``block``, ``right`` those of ``b``.
    """
    left, right = (materialize(spread(side, text).select(text, "block", trigram_set(F.col(text)).alias("tokens")), "blocks")
                   for side, text in ((left, a), (right, b)))
    full = right.groupBy("block").count().where(F.col("count") > crowded).select("block")
    found = None
    if not full.isEmpty():
        found = similar_sets(*[side.join(full, "block", "left_semi") for side in (left, right)], above, a, b, "block")
        left, right = (side.join(full, "block", "left_anti") for side in (left, right))
    kinds = T.StructType([T.StructField(a, T.StringType()), T.StructField(b, T.StringType()), T.StructField("similarity", T.FloatType())])
    pairs = compare_in_groups(left, right, "block", a, b, lambda some, others: alike_in_groups(some, others, a, b, above), kinds, GROUP_ROWS, BATCH_ROWS)
    return pairs if found is None else pairs.unionByName(found.where(F.col("similarity").cast("double") > F.lit(above)))

"""All pairs within a block, and a cheap test of whether two sets can be alike.

Each block is cut into parts by its size on one side; the other side meets every part. Pairs are many and
short, so they are dealt over all partitions of the session, not by their bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import spread

# Rows of the left side in one part of a block.
PART_ROWS = 200


def block_pairs(left: DataFrame, right: DataFrame, text: str, block: str = "block", rows: int = PART_ROWS) -> DataFrame:
    """Every row of ``left`` with every row of ``right`` of the same block, each pair once.

    ``text`` is the column that tells the left rows of a block apart, ``rows`` the left rows in one part.
    """
    parts = left.groupBy(block).agg(F.ceil(F.count(F.lit(1)) / rows).cast("int").alias("_parts"))
    dealt = left.join(parts, block).withColumn("_part", F.pmod(F.hash(text), "_parts")).drop("_parts")
    met = right.join(parts, block).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    return spread(dealt, block, "_part").join(spread(met, block, "_part"), [block, "_part"]).drop("_part")


def set_print(tokens: Column) -> Column:
    """A long that changes by one bit when one member is put into or taken out of the set."""
    bit = F.transform(tokens, lambda t: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(t), F.lit(64))))
    return F.aggregate(bit, F.lit(0).cast("long"), lambda done, x: done.bitwiseXOR(x))


def few_apart(a_size: Column, b_size: Column, least: float) -> Column:
    """Whether two sets with the prints ``a_print`` and ``b_print`` can have a Jaccard ratio of ``least``.

    Alike sets have few members that only one of them holds.
    """
    most = F.lit((1 - least) / (1 + least) + 1e-6) * (a_size + b_size)
    apart = F.bit_count(F.col("a_print").bitwiseXOR(F.col("b_print")))
    return (F.abs(a_size - b_size) <= most) & (apart <= most)

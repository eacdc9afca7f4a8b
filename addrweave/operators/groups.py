"""Texts of one key brought together and compared within a task, so that pairs are neither joined nor moved.

Keys with many texts are cut into parts on both sides, and each part of one side meets each of the other.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import shuffle_partitions


def _divided(left: DataFrame, right: DataFrame, key: str, a: str, b: str, rows: int) -> list[DataFrame]:
    """Both sides with ``group``: texts of one key, in parts of some ``rows`` rows, so that each part of one side meets each of the other."""
    def parts(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / rows).cast("int").alias(name))

    counts = parts(left, "_a_parts").join(parts(right, "_b_parts"), key)
    out = []
    for side, text, own, other in ((left, a, "_a_part", "_b_part"), (right, b, "_b_part", "_a_part")):
        dealt = (side.join(counts, key).withColumn(own, F.pmod(F.hash(text), f"{own}s"))
                 .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))))
        out.append(dealt.withColumn("group", F.concat_ws(" ", "_a_part", "_b_part", key)).drop(key, "_a_part", "_b_part", "_a_parts", "_b_parts"))
    return out


def compare_in_groups(left: DataFrame, right: DataFrame, key: str, a: str, b: str, compare: Callable[[pa.Table, pa.Table], pa.Table],
                      kinds: T.StructType, rows: int, batch_rows: int) -> DataFrame:
    """What ``compare`` finds between the texts ``a`` of ``left`` and ``b`` of ``right`` that share a ``key``; both are stored tables.

    ``compare`` gets whole groups of both sides, told apart by ``group``: parts of some ``rows`` rows, some ``batch_rows`` in all.
    """
    # Batches of groups, so that small groups don't cost a call each and a batch stays small.
    tasks = shuffle_partitions(left.sparkSession)
    batches = max(tasks, (left.count() + right.count()) // batch_rows)
    sides = [side.withColumn("_batch", F.pmod(F.hash("group"), F.lit(batches))).repartition(tasks, "_batch").groupBy("_batch")
             for side in _divided(left, right, key, a, b, rows)]
    return sides[0].cogroup(sides[1]).applyInArrow(compare, kinds)

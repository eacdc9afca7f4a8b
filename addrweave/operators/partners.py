"""The most similar partner of each text among the texts that share a phonetic key, by Indel ratio.

A phonetic key has few values, so most pairs that share one are far apart. Scoring them all would waste
nearly all of the work, and so would moving them: their number grows with the square of a key's texts. So the texts of
a key are brought together, in parts where there are many, and each task keeps only the best partner of each text.

``partners_by_print`` does the same for few texts and a stored table that stays where it is. Close partners are looked
for first there, and only texts without one are compared again at the next lower ratio.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.best_partner import best_in_groups
from ..functions.indel import indel_ratio
from ..sources.tables import materialize, spread
from .groups import compare_in_groups

# Ratios at which partners are looked for before the least ratio accepted.
CLOSE = (90.0, 80.0)
# Rows of a side in one part of a key, and rows that are handed over together.
GROUP_ROWS, BATCH_ROWS = 10_000, 100_000


def with_char_print(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` with ``out``, two longs in which one bit changes at most when one character is put into or taken out of ``text``.

    Every character, told apart by how often it occurred before, flips one of the 128 bits.
    """
    def place(c: Column, i: Column) -> Column:
        return F.pmod(F.hash(c, i - F.array_position("_chars", c).cast("int")), F.lit(128))

    def half(start: int) -> Column:
        # A shift by the place itself would wrap around.
        bit = lambda p: F.when(p.between(start, start + 63), F.call_function("shiftleft", F.lit(1).cast("long"), p - start)).otherwise(F.lit(0).cast("long"))
        return F.aggregate("_places", F.lit(0).cast("long"), lambda done, p: done.bitwiseXOR(bit(p)))

    placed = df.withColumn("_chars", F.array_sort(F.split(text, ""))).withColumn("_places", F.transform("_chars", place))
    return placed.withColumn(out, half(0)).withColumn(f"{out}_2", half(64)).drop("_chars", "_places")


def may_reach(ratio: float) -> Column:
    """Whether texts with these sizes and character prints can have this Indel ratio.

    Only numbers are compared, as most pairs of a key go no further.
    """
    most = F.lit(1 - ratio / 100) * (F.col("_n_size") + F.col("_a_size")) + F.lit(1e-6)
    apart = F.bit_count(F.col("_n_print").bitwiseXOR(F.col("_a_print"))) + F.bit_count(F.col("_n_print_2").bitwiseXOR(F.col("_a_print_2")))
    return (F.abs(F.col("_n_size") - F.col("_a_size")) <= most) & (apart <= most)


def best_partners(asked: DataFrame, offered: DataFrame, ratio_min: float, itself: bool = True, rows: int = GROUP_ROWS) -> DataFrame:
    """(n, address, rank, ratio): for each text of ``asked`` (n, key) its partner of ``offered`` (key, address, rank).

    The highest ratio of at least ``ratio_min`` wins, ties go to the smallest ``rank``. A text may have
    several keys, one per row. Without ``itself`` a text is no partner of its own.

    Pairs are formed and compared within a task; only the best one of each text and key leaves it.
    """
    asked, offered = materialize(asked.select("n", "key"), "asked"), materialize(offered.select("key", "address", "rank"), "offered")
    kinds = T.StructType([T.StructField("n", T.StringType()), offered.schema["address"], offered.schema["rank"], T.StructField("ratio", T.DoubleType())])
    near = compare_in_groups(asked, offered, "key", "n", "address", lambda left, right: best_in_groups(left, right, ratio_min, itself), kinds, rows, BATCH_ROWS)
    best = near.groupBy("n").agg(F.min(F.struct((-F.col("ratio")).alias("far"), "rank", "address")).alias("best"))
    return materialize(best, "partners").select("n", "best.address", "best.rank", (-F.col("best.far")).alias("ratio"))


def partners_by_print(asked: DataFrame, offered: DataFrame, ratio_min: float, close: tuple[float, ...] = CLOSE, itself: bool = True,
                      together: Callable[[DataFrame, DataFrame], DataFrame] = lambda some, others: some.join(others, "key")) -> DataFrame:
    """The same for few texts and a stored table: both have character prints, ``_n_print`` and ``_a_print``.

    ``together`` joins the two on their key.
    """
    asked, offered = asked.withColumn("_n_size", F.length("n")), offered.withColumn("_a_size", F.length("address"))
    found = None
    for ratio in [*(r for r in close if r > ratio_min), ratio_min]:
        left = asked if found is None else asked.join(found, "n", "left_anti")
        pairs = together(left, offered).where(may_reach(ratio)).groupBy("n", "address").agg(F.min("rank").alias("rank"))
        if not itself:
            pairs = pairs.where("n != address")
        scored = (spread(pairs, "n", "address").withColumn("ratio", indel_ratio(F.col("n"), F.col("address")))
                  .where(F.col("ratio") >= F.lit(ratio)))
        best = scored.groupBy("n").agg(F.min(F.struct((-F.col("ratio")).alias("far"), "rank", "address")).alias("best"))
        best = materialize(best, "partners")
        found = best if found is None else found.unionByName(best)
    return found.select("n", "best.address", "best.rank", (-F.col("best.far")).alias("ratio"))

"""Pairs of texts whose trigram sets are alike, found by their rarest trigrams.

Two sets of a given likeness share so many members that one of them is among the rarest few of both.
So only those are joined on, at the places where the pair's sizes allow it, and each pair is formed once, at its first
shared trigram. Frequent trigrams, which most texts have, never bring texts together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .pairs import block_pairs, few_apart, set_print

# Ratios at which near sets are looked for before the least ratio accepted.
CLOSE = (0.8, 0.7)
# Rows of one trigram compared in one part.
PART_ROWS = 2000


def _ordered(texts: DataFrame, name: str, group: str, counts: DataFrame) -> DataFrame:
    """(name, group, tokens): the set of each text, rarest members first."""
    tokens = texts.select(name, group, F.explode("tokens").alias("token")).join(counts, [group, "token"], "left")
    ranked = F.array_sort(F.collect_list(F.struct(F.coalesce("_held", F.lit(0)).alias("_held"), "token")))
    return tokens.groupBy(name, group).agg(ranked["token"].alias("tokens"))


def _rarest(texts: DataFrame, side: str, group: str, least: float) -> DataFrame:
    """A row for each member that can be the first one shared with a set of this likeness."""
    size, tokens = f"{side}_size", f"{side}_tokens"
    most = F.col(size) - F.ceil(F.lit(least) * F.col(size) - F.lit(1e-6)) + 1
    texts = texts.withColumnRenamed("tokens", tokens).withColumn(size, F.size(tokens)).withColumn(f"{side}_print", set_print(F.col(tokens)))
    members = texts.select("*", F.posexplode(F.slice(tokens, F.lit(1), most.cast("int"))).alias(f"{side}_place", "token"))
    return members.withColumn("member", F.struct(group, "token")).drop(group, "token")


def similar_sets(asked: DataFrame, offered: DataFrame, least: float, a: str = "a", b: str = "b", group: str | None = None) -> DataFrame:
    """(a, b, similarity): pairs of texts whose sets have a Jaccard ratio of ``least`` (over 0) or more, each once.

    ``asked`` has a column named ``a`` and ``tokens`` (distinct, no nulls), ``offered`` one named ``b`` and ``tokens``. With ``group``, a column of both,
    only texts of the same group meet. Texts with an empty set have no partner. The ratio is a float32.
    """
    if group is None:
        group = "_all"
        asked, offered = asked.withColumn(group, F.lit(0)), offered.withColumn(group, F.lit(0))
    counts = offered.select(group, F.explode("tokens").alias("token")).groupBy(group, "token").agg(F.count("*").alias("_held"))
    left = _rarest(_ordered(asked, a, group, counts), "a", group, least)
    right = _rarest(_ordered(offered, b, group, counts), "b", group, least)
    # So many members must be shared, all of them at this place or behind it.
    shared = F.ceil(F.lit(least / (1 + least)) * (F.col("a_size") + F.col("b_size")) - F.lit(1e-6))
    fits = (F.col("a_place") + shared <= F.col("a_size")) & (F.col("b_place") + shared <= F.col("b_size"))
    fits = fits & few_apart(F.col("a_size"), F.col("b_size"), least)
    both = block_pairs(left, right, a, "member", PART_ROWS).where(fits).withColumn("both", F.array_intersect("a_tokens", "b_tokens"))
    return (both.where(F.col("both")[0] == F.col("member.token"))
            .select(a, b, jaccard(F.size("both"), F.col("a_size"), F.col("b_size")).alias("similarity"))
            .where(F.col("similarity") >= F.lit(least).cast("float")))


def nearest_sets(asked: DataFrame, offered: DataFrame, least: float, count: int, a: str = "a", b: str = "b", close: tuple[float, ...] = CLOSE) -> DataFrame:
    """Pairs as ``similar_sets`` gives them, with the ``count`` nearest of each text among them and all that are as near.

    Near sets are looked for first, as few trigrams are enough to find them. Only texts that have too few are compared again at the next lower ratio.
    """
    found = None
    for ratio in [*(r for r in close if r > least), least]:
        pairs = materialize(similar_sets(asked, offered, ratio, a, b), "near_sets")
        if ratio > least:
            served = pairs.groupBy(a).agg(F.count("*").alias("_near")).where(F.col("_near") >= count).select(a)
            asked, pairs = asked.join(served, a, "left_anti"), pairs.join(served, a, "left_semi")
        found = pairs if found is None else found.unionByName(pairs)
    return found


def jaccard(shared: Column, one: Column, other: Column) -> Column:
    """Float32 ratio of shared members to all members of two sets."""
    return (shared / (one + other - shared)).cast("float")

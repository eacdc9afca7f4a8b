"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source gets a target number of words. Equal blocks of words go to the sources by highest
quotients of that target, and a source's blocks to its shards in the same way. A shard is a seeded
random part of a source, small enough for one task, so a source that holds a third of all documents
is spread over many tasks. Within a shard the documents stand in seeded order, and its quota is taken
from there: whole passes first, then a run of blocks from a seeded start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .text import text_of, word_count

WEIGHTS = (5, 2, 1)
#: A source is repeated this often at most.
REPEATS = 3
BLOCK_WORDS = 16
SHARD_DOCS = 2_000
SEED = 7


def targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """``sources`` (source, source_size) with ``target``.

    The sources, in code-point order with null last, take the weights in turn and share the sum of
    all sizes. What exceeds ``repeats`` times a source's size is shared out again by weight: every
    target is the smaller of that bound and ``level * weight``, with one level for all.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    bound = F.col("source_size") * repeats
    # One row per source. By rising bound / weight, the level with all earlier sources at their bound is greatest at the right one.
    rising = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - (F.sum("bound").over(rising) - F.col("bound"))
    return (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1))
            .withColumn("bound", bound)
            .withColumn("level", left / F.sum("weight").over(rest))
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("bound").cast("double"), F.col("level") * F.col("weight")))
            .drop("weight", "bound", "level"))


def apportion(parties: DataFrame, group: list[str], votes: str, total: str, out: str) -> DataFrame:
    """``parties`` with ``out``: its seats of the group's ``total`` by the Sainte-Laguë method.

    Seats go to the highest quotients votes / (2 * seats so far + 1); ties go to the first party in the
    order of its columns. Rounding votes / (votes per seat) comes within half a seat per party of the
    total, so only the quotients around that point are ranked. No votes: no seats.
    """
    whole = Window.partitionBy(*group)
    columns = parties.columns
    share = F.when(F.sum(votes).over(whole) > 0, F.col(votes) / F.sum(votes).over(whole)).otherwise(0.0)
    rounded = (parties.withColumn("_share", share)
               .withColumn("_n", F.count("*").over(whole))
               .withColumn("_seats", F.floor(F.col("_share") * F.col(total) + 0.5))
               .withColumn("_missing", F.when(F.sum(votes).over(whole) > 0, F.col(total) - F.sum("_seats").over(whole)).otherwise(0)))
    # No party gains or loses more than this on the way to the total.
    near = F.ceil(1.5 * F.col("_n") * F.col("_share")) + 2
    seat = F.when(F.col("_missing") > 0, F.col("_seats") + F.col("_j")).otherwise(F.col("_seats") - F.col("_j") + 1)
    quotient = F.when(seat > 0, F.col(votes) / (2 * seat - 1))
    order = F.when(F.col("_missing") > 0, -quotient).otherwise(quotient)
    rank = F.row_number().over(Window.partitionBy(*group, F.col("_j") > 0).orderBy(F.col("_q").asc_nulls_last(), *columns))
    changed = F.when((F.col("_j") > 0) & F.col("_q").isNotNull() & (F.col("_rank") <= F.abs("_missing")), F.signum("_missing")).otherwise(0)
    return (rounded.withColumn("_j", F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("_missing") == 0, 0).otherwise(near))))
            .withColumn("_q", F.when(F.col("_j") > 0, order)).withColumn("_rank", rank)
            .groupBy(*columns).agg((F.first("_seats") + F.sum(changed)).cast("long").alias(out)))


def _overlap(start: Column, end: Column) -> Column:
    """Words of a document, which lies before ``_end``, between two places of its shard."""
    return F.greatest(F.least(end, F.col("_end")) - F.greatest(start, F.col("_end") - F.col("size")), F.lit(0))


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = WEIGHTS,
          repeats: int = REPEATS, block: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """(key, size, source_size, target, taken) of each row of ``docs``.

    ``size``: words of the text, 0 for null. ``taken``: words of it that the mix takes, repeats counted,
    ``repeats`` times its size at most. A null source is a source like any other, the last in order. Equal
    input gives equal output. Repeated rows count as documents of their own; an empty table gives none.
    """
    sized = materialize(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text_of(text)).alias("size"),
                                    F.xxhash64(key, text, F.lit(seed)).alias("order")), "sizes")
    sources = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")), weights, repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block)
    sources = materialize(apportion(sources.withColumn("blocks", blocks).withColumn("all", F.lit(0)), ["all"], "target", "blocks", "quota")
                          .select("source", "source_size", "target", "quota", F.ceil(F.col("docs") / SHARD_DOCS).alias("shards")), "quotas")
    other = sources.withColumnRenamed("source", "_source")
    dealt = (sized.join(other, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("shard", F.pmod(F.xxhash64("order"), F.col("shards"))))
    shards = apportion(dealt.groupBy("source", "shard", "quota").agg(F.sum("size").alias("shard_size")), ["source"], "shard_size", "quota", "shard_quota")
    shards = materialize(shards.select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size", "shard_quota"), "quotas")
    words = F.least(F.col("shard_quota") * block, F.col("shard_size") * repeats)
    start = F.pmod(F.xxhash64("source", "shard", F.lit(seed)), F.greatest(F.floor(F.col("shard_size") / block), F.lit(1))) * block
    run_end = F.col("_start") + F.col("_words") % F.col("shard_size")
    taken = (F.floor(F.col("_words") / F.col("shard_size")) * F.col("size") + _overlap(F.col("_start"), run_end)
             + _overlap(F.lit(0), run_end - F.col("shard_size")))
    return (dealt.withColumn("_end", F.sum("size").over(Window.partitionBy("source", "shard").orderBy("order", "key", "size").rowsBetween(Window.unboundedPreceding, 0)))
            .join(shards, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
            .withColumn("_words", words).withColumn("_start", start)
            .select(F.col("key").alias(key), "size", "source_size", "target",
                    F.when(F.col("size") > 0, taken).otherwise(0).cast("long").alias("taken")))

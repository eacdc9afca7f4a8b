"""Review reports over the matching tiers: links that are close calls.

A fuzzy match is a close call when the second-best canonical candidate of the same
listing text scores within ``margin`` of the winner: a small change of the text
or of the threshold would flip the link. Both the winner and the runner-up are
map-side-combined ``max_by`` aggregates per text, so a text with many candidates is
reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.trigram import confidence, word_similarity
from ..sources.tables import materialize
from .match import BATCH, Profile, best_by, fuzzy_candidates

MARGIN = 0.02


def fuzzy_close_calls(keys: DataFrame, canonical: DataFrame, profile: Profile = BATCH,
                      margin: float = MARGIN) -> DataFrame:
    """Texts whose accepted fuzzy winner leads the runner-up by at most ``margin``.

    ``keys`` holds the texts the fuzzy tier sees (column ``n``). Ties order by the
    lowest address id, as in the tier itself.
    """
    cands = fuzzy_candidates(keys, canonical, profile.sim_min)
    scored = materialize(
        cands.select("n", "address_id", "address",
                     confidence(F.col("similarity"), word_similarity(F.col("n"), F.col("address"))).alias("conf")),
        "fuzzy_scores")
    best = best_by(scored, "n", "conf", ["address_id", "address", "conf"]).where(F.col("conf") >= profile.conf_min)
    others = scored.join(best.select("n", F.col("address_id").alias("_best_id")), "n").where(
        F.col("address_id") != F.col("_best_id"))
    second = best_by(others, "n", "conf", ["address_id", "address", "conf"])
    b = best.select("n", F.col("address_id").alias("best_address_id"), F.col("address").alias("best_address"),
                    F.col("conf").alias("best_confidence"))
    s = second.select("n", F.col("address_id").alias("runner_up_address_id"),
                      F.col("address").alias("runner_up_address"), F.col("conf").alias("runner_up_confidence"))
    margin_col = F.col("best_confidence") - F.col("runner_up_confidence")
    return (b.join(s, "n").withColumn("margin", margin_col)
            .where(F.col("margin") <= F.lit(margin) + F.lit(1e-12)))

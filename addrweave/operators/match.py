"""The three matching tiers, each over a table of distinct normalised addresses.

Every tier takes ``keys``, a DataFrame with one column ``n`` holding distinct
normalised listing addresses, and returns at most one match per ``n``:
``(n, matched_address_id, match_type, confidence_score)``. Working on distinct
texts instead of listing rows means a building that holds a third of all
listings costs one comparison per distinct spelling, not one per listing; the
caller joins the matches back to its rows.

- exact: equal text; among canonical rows sharing the text the lowest id wins.
- fuzzy: equal 10-character block key; candidates need trigram similarity above
  ``sim_min``; the best by mean of similarity and word similarity wins (ties to
  the lowest id) and is accepted at ``conf_min``.
- phonetic: equal metaphone key or equal full-address soundex key; the best Indel
  ratio of at least ``ratio_min`` wins (ties to the lowest id), looked for among
  close texts first (``partners``); confidence is a constant.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.phonetic import metaphone, soundex_full
from ..functions.trigram import confidence, word_similarity
from ..functions.text import truthy
from ..sources.tables import spread
from ..schema import EXACT, FUZZY, PHONETIC
from .candidates import alike_in_blocks
from .partners import best_partners

BLOCK_LEN = 10


@dataclass(frozen=True)
class Profile:
    """Thresholds of one matching profile."""

    sim_min: float = 0.7           # fuzzy candidates need similarity strictly above this
    conf_min: float = 0.7          # fuzzy best candidate is accepted at this confidence
    ratio_min: float = 70.0        # phonetic best candidate needs this Indel ratio
    phonetic_confidence: float = 0.6
    round_digits: int | None = None  # fuzzy confidence rounding (lookups round to 2)


@dataclass
class TierMatches:
    """Match sets of the three tiers, each keyed by distinct normalised text ``n``."""

    keys: DataFrame
    exact: DataFrame
    fuzzy: DataFrame
    phonetic: DataFrame

    def all(self) -> DataFrame:
        return self.exact.unionByName(self.fuzzy).unionByName(self.phonetic)


BATCH = Profile()
# Single-address lookups take looser fuzzy candidates (0.7 * 0.8) and round the score.
LOOKUP = Profile(sim_min=0.7 * 0.8, round_digits=2)

MATCH_FIELDS = ["n", "matched_address_id", "matched_address", "match_type", "confidence_score"]


def block_key(c):
    """First ten characters as stored (the whole text when shorter)."""
    return F.substring(c, 1, BLOCK_LEN)


def exact_index(canonical: DataFrame) -> DataFrame:
    """One row per canonical address text with the lowest id holding it."""
    return (canonical.where(F.col("address").isNotNull())
            .groupBy("address").agg(F.min("address_id").alias("address_id")))


def match_exact(keys: DataFrame, canonical: DataFrame) -> DataFrame:
    """Exact tier: canonical text equal to ``n`` (case and spaces count)."""
    idx = exact_index(canonical)
    return (keys.join(idx, keys["n"] == idx["address"], "inner")
            .select("n", F.col("address_id").alias("matched_address_id"), F.col("address").alias("matched_address"),
                    F.lit(EXACT).alias("match_type"), F.lit(1.0).alias("confidence_score")))


def fuzzy_candidates(keys: DataFrame, canonical: DataFrame, sim_min: float) -> DataFrame:
    """Pairs (n, address, address_id, similarity) in the same block with trigram similarity above ``sim_min``."""
    asked = spread(keys, "n").select("n", block_key(F.col("n")).alias("block"))
    known = spread(exact_index(canonical), "address")
    return alike_in_blocks(asked, known.select("address", block_key(F.col("address")).alias("block")), sim_min, "n", "address").join(known, "address")


def best_by(df: DataFrame, key: str, score: str, payload: list[str]) -> DataFrame:
    """Per ``key``: the row with the highest ``score``, ties to the lowest ``address_id``.

    A partial aggregate (map-side combine), so a hot key is reduced before the shuffle.
    """
    order = F.struct(F.col(score), (-F.col("address_id")).alias("_neg_id"))
    best = df.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in payload]), order).alias("_b"))
    return best.select(key, *[F.col(f"_b.{c}").alias(c) for c in payload])


def match_fuzzy(keys: DataFrame, canonical: DataFrame, profile: Profile = BATCH) -> DataFrame:
    """Fuzzy tier over prefix blocks."""
    return best_fuzzy(spread(fuzzy_candidates(keys, canonical, profile.sim_min), "n"), profile)


def best_fuzzy(candidates: DataFrame, profile: Profile) -> DataFrame:
    """The accepted match of each text among its candidates (n, address, address_id, similarity)."""
    scored = candidates.withColumn(
        "conf", confidence(F.col("similarity"), word_similarity(F.col("n"), F.col("address"))))
    best = best_by(scored, "n", "conf", ["address_id", "address", "conf"]).where(F.col("conf") >= profile.conf_min)
    conf = F.col("conf") if profile.round_digits is None else F.round(F.col("conf"), profile.round_digits)
    return best.select("n", F.col("address_id").alias("matched_address_id"), F.col("address").alias("matched_address"),
                       F.lit(FUZZY).alias("match_type"), conf.alias("confidence_score"))


def fill_phonetic_keys(canonical: DataFrame, force: bool = False) -> DataFrame:
    """Canonical rows with metaphone and soundex keys filled.

    Without ``force`` only rows with an address and a missing key are computed (both keys
    are then rewritten); with ``force`` every row with an address is recomputed.
    """
    addr = F.col("address")
    todo = addr.isNotNull() if force else (
        addr.isNotNull() & (F.col("metaphone_key").isNull() | F.col("soundex_key").isNull()))
    return (spread(canonical)
            .withColumn("metaphone_key", F.when(todo, metaphone(addr)).otherwise(F.col("metaphone_key")))
            .withColumn("soundex_key", F.when(todo, soundex_full(addr)).otherwise(F.col("soundex_key"))))


def phonetic_keys(metaphone_key, soundex_key):
    """Both keys in one array, marked by kind; keys that are null or empty are left out."""
    marked = [F.when(truthy(key), F.concat(F.lit(kind), key)) for kind, key in (("m", metaphone_key), ("s", soundex_key))]
    return F.array_compact(F.array(*marked))


def match_phonetic(keys: DataFrame, keyed_canonical: DataFrame, profile: Profile = BATCH) -> DataFrame:
    """Phonetic tier: best Indel ratio among key-sharing canonical texts."""
    # Dealing out the rows between the keys and their use keeps Spark from computing each key several times.
    sounds = spread(keys.select("n", metaphone(F.col("n")).alias("metaphone_key"), soundex_full(F.col("n")).alias("soundex_key")), "n")
    asked = sounds.select("n", F.explode(phonetic_keys(F.col("metaphone_key"), F.col("soundex_key"))).alias("key"))
    known = spread(keyed_canonical.where(F.col("address").isNotNull()).select("address", "address_id", "metaphone_key", "soundex_key"), "address")
    offered = (known.select("address", "address_id", F.explode(phonetic_keys(F.col("metaphone_key"), F.col("soundex_key"))).alias("key"))
               .groupBy("key", "address").agg(F.min("address_id").alias("rank")))
    return phonetic_matches(best_partners(asked, offered, profile.ratio_min), profile)


def phonetic_matches(partners: DataFrame, profile: Profile) -> DataFrame:
    """Partners (n, address, rank: the lowest id of the address) as matches."""
    return partners.select(
        "n", F.col("rank").alias("matched_address_id"), F.col("address").alias("matched_address"),
        F.lit(PHONETIC).alias("match_type"), F.lit(profile.phonetic_confidence).alias("confidence_score"))

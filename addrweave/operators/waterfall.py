"""The batch waterfall: exact, then fuzzy over the rest, then phonetic over what is left.

Input is the parsed listings table (one row per listing with ``normalized_address``
and ``parse_reason``). The tiers run on the distinct non-empty normalised texts;
each tier sees only texts the earlier tiers left unmatched (a left anti join),
and the union of the three match sets is joined back to every listing row.

Final reason of an unmatched listing: 'empty address' when both lines were
empty; 'no exact match found' when the text normalised to '' (nothing can match
it and the phonetic tier refuses it); otherwise 'no phonetic match found'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.tagger import Tagger
from ..schema import REASON_NO_EXACT, REASON_NO_PHONETIC
from ..sources.tables import materialize
from .parse import parse_listing_texts
from .match import BATCH, MATCH_FIELDS, Profile, TierMatches, fill_phonetic_keys, match_exact, match_fuzzy, match_phonetic
from .match_index import MatchIndex, match_with_index

RESULT_COLUMNS = ["matched_address_id", "matched_address", "match_type", "confidence_score", "unmatch_reason"]


def distinct_keys(parsed: DataFrame, col: str = "normalized_address") -> DataFrame:
    """Distinct non-empty normalised texts as column ``n`` (partially aggregated before the shuffle)."""
    return parsed.where(F.col(col).isNotNull() & (F.col(col) != "")).select(F.col(col).alias("n")).distinct()


def match_keys(keys: DataFrame, canonical: DataFrame, profile: Profile = BATCH,
               keyed_canonical: DataFrame | None = None) -> TierMatches:
    """Run the three tiers over the distinct texts ``keys``; each result is written once, so no cache outlives the run."""
    keys = materialize(keys, "keys")
    exact = materialize(match_exact(keys, canonical), "exact")
    rest = keys.join(exact.select("n"), "n", "left_anti")
    fuzzy = materialize(match_fuzzy(rest, canonical, profile), "fuzzy")
    left = rest.join(fuzzy.select("n"), "n", "left_anti")
    keyed = keyed_canonical if keyed_canonical is not None else fill_phonetic_keys(canonical)
    phonetic = match_phonetic(left, keyed, profile)
    return TierMatches(keys, exact, fuzzy, phonetic)


def attach_matches(parsed: DataFrame, matches: DataFrame, col: str = "normalized_address") -> DataFrame:
    """Join tier matches back to every parsed row and set the final unmatch reason."""
    m = matches.select(*MATCH_FIELDS).withColumnRenamed("n", col)
    base = parsed.drop(*[c for c in RESULT_COLUMNS if c in parsed.columns])
    j = base.join(m, col, "left")
    reason = (F.when(F.col("matched_address_id").isNotNull(), F.lit(None).cast("string"))
              .when(F.col("parse_reason").isNotNull(), F.col("parse_reason"))
              .when(F.col(col) == "", F.lit(REASON_NO_EXACT))
              .otherwise(F.lit(REASON_NO_PHONETIC)))
    return j.withColumn("unmatch_reason", reason)


def run_waterfall(parsed: DataFrame, canonical: DataFrame | None = None, profile: Profile = BATCH, keyed_canonical: DataFrame | None = None,
                  texts: DataFrame | None = None, index: MatchIndex | None = None) -> DataFrame:
    """Every parsed listing with ``matched_address_id``, ``match_type``, ``confidence_score``, ``unmatch_reason``.

    ``texts`` is the parsed distinct-text table when the caller has it (``parse_listing_texts``);
    the tiers then read their distinct texts from it instead of from the listing rows. With a stored ``index``
    the canonical list itself is not read.
    """
    keys = distinct_keys(texts if texts is not None else parsed)
    tiers = match_keys(keys, canonical, profile, keyed_canonical) if index is None else match_with_index(keys, index, profile)
    return attach_matches(parsed, tiers.all())


def run_listing_waterfall(listings: DataFrame, canonical: DataFrame | None = None, profile: Profile = BATCH,
                          keyed_canonical: DataFrame | None = None, tagger: Tagger | None = None, index: MatchIndex | None = None) -> DataFrame:
    """Parse listing rows (distinct texts once, with the trained ``tagger`` if there is one) and run the waterfall over them."""
    rows, texts = parse_listing_texts(listings, tagger)
    return run_waterfall(rows, canonical, profile, keyed_canonical, texts, index)

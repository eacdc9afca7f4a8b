"""URL filter: host and path rules first, then a character language model for what no rule decides.

Two models of the characters of a URL are trained, one on accepted and one on rejected URLs. They see all of
it but the host suffix and the start of the path that a rule names, and both sides weigh the same under each
rule: else the models would learn the rules and not how a bad URL looks. They are
smoothed Markov models of variable order: a history of up to five characters counts from ``SEEN``
occurrences on, however large the table, and each history is smoothed with the next shorter one. A URL's score is
the mean difference of both log-likelihoods over its characters; the limit is the one that tells the training URLs apart best.

Everything runs as joins and aggregates. Characters outside the alphabet count as one more character.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize

ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789.-_/?=&%#:~"
OTHER, START = "*", "^"
ORDER, SEEN, SMOOTHING = 5, 2, 4.0
#: Scores are put into bins of this width to find the limit.
BIN = 0.01

#: (host, start of the path, verdict); a host rule holds for its subdomains, the longest rule wins.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: Host names with one of these words serve as examples of rejected URLs.
UNWANTED = ("spam", "pills", "casino", "porn", "viagra", "xxx", "bets", "poker", "jackpot", "replica", "loans")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both empty without a ``://``."""
    rest = F.when(url.contains("://"), F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_of(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, written as host and path, and its verdict; null where none fits."""
    name = verdict = None
    for rule_host, start, says in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        name = F.when(fits, rule_host + start) if name is None else name.when(fits, rule_host + start)
        verdict = F.when(fits, says) if verdict is None else verdict.when(fits, says)
    return name, verdict


def spelled_out(url: Column, rules=RULES) -> Column:
    """What the models see of a URL: host, path, query and fragment without the host suffix and path start that a rule names.

    Empty without a host.
    """
    host, path = split_url(url)
    rest = F.substring(url, F.instr(url, "://") + 3 + F.length(host) + F.length(path), F.length(url))
    longest = lambda names: "|".join(re.escape(n) for n in sorted(set(names), key=lambda n: (-len(n), n)))
    if rules:
        host_seen = F.regexp_replace(host, rf"(?:^|\.)(?:{longest(r[0] for r in rules)})$", "")
        path = F.regexp_replace(path, rf"^(?:{longest(r[1] for r in rules)})", "/")
    else:
        host_seen = host
    seen = F.when(host != "", F.concat(host_seen, path, rest)).otherwise("")
    return F.regexp_replace(F.lower(seen), f"[^{ALPHABET.replace('-', '')}-]", OTHER)


def balanced(examples: DataFrame) -> DataFrame:
    """``examples`` (rule, accepted, ...) with a ``weight`` that makes both sides equal under each rule, and where none fits.

    Where one side is missing, the other one says nothing about looks and weighs nothing.
    """
    sides = examples.groupBy(F.coalesce("rule", F.lit("")).alias("_rule")).agg(
        F.count_if("accepted").alias("_yes"), F.count_if(~F.col("accepted")).alias("_no"))
    # One row per rule.
    return (examples.withColumn("_rule", F.coalesce("rule", F.lit(""))).join(F.broadcast(sides), "_rule")
            .withColumn("weight", F.least("_yes", "_no") / F.when(F.col("accepted"), F.col("_yes")).otherwise(F.col("_no")))
            .drop("_rule", "_yes", "_no"))


def _positions(urls: DataFrame) -> DataFrame:
    """A row per character of ``spelled``, with the ``ORDER`` characters before it."""
    text = F.concat(F.lit(START * ORDER), F.col("spelled"))
    return (urls.withColumn("_text", text).withColumn("_at", F.explode(F.sequence(F.lit(1), F.length("spelled"))))
            .withColumn("char", F.substring("_text", F.col("_at") + ORDER, F.lit(1)))
            .withColumn("history", F.substring("_text", F.col("_at"), F.lit(ORDER))).drop("_text", "_at"))


def _suffix(history: str, length: int) -> Column:
    return F.right(F.col(history), F.lit(length)) if length else F.lit("")


def train(examples: DataFrame, seen: int = SEEN) -> DataFrame:
    """(history, char, weight) from ``examples`` (spelled, accepted, weight).

    ``weight``: log P(character | history) among accepted URLs less that among rejected ones, for histories that occur
    ``seen`` times or more. Without examples there are no rows.
    """
    chars = F.array(*map(F.lit, [*ALPHABET, OTHER]))
    size = len(ALPHABET) + 1
    counts = materialize(_positions(examples).groupBy("history", "char").agg(
        F.sum(F.when(F.col("accepted"), F.col("weight")).otherwise(0.0)).alias("yes"),
        F.sum(F.when(F.col("accepted"), 0.0).otherwise(F.col("weight"))).alias("no"), F.count("*").alias("n")), "urls")
    levels, shorter = None, None
    for length in range(ORDER + 1):
        grouped = (counts.groupBy(_suffix("history", length).alias("history"), "char").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"), F.sum("n").alias("n"))
                   .groupBy("history").agg(F.map_from_entries(F.collect_list(F.struct("char", F.struct("yes", "no")))).alias("seen"),
                                           F.sum("yes").alias("yes"), F.sum("no").alias("no"), F.sum("n").alias("n"))
                   .where(F.col("n") >= seen))
        if shorter is None:
            even = F.array_repeat(F.lit(1.0 / size), size)
            grouped = grouped.withColumn("p_yes", even).withColumn("p_no", even)
        else:
            grouped = grouped.withColumn("_short", _suffix("history", length - 1)).join(shorter, "_short")

        def smoothed(side: str) -> Column:
            return F.zip_with(chars, f"p_{side}", lambda c, p: (
                F.coalesce(F.try_element_at("seen", c)[side], F.lit(0.0)) + SMOOTHING * p) / (F.col(side) + SMOOTHING))

        level = materialize(grouped.select("history", smoothed("yes").alias("p_yes"), smoothed("no").alias("p_no")), "urls")
        shorter = level.withColumnRenamed("history", "_short")
        levels = level if levels is None else levels.union(level)
    return materialize(levels.select("history", F.map_from_arrays(chars, F.zip_with("p_yes", "p_no", lambda y, n: F.log(y / n))).alias("weights"))
                       .select("history", F.explode("weights").alias("char", "weight")), "urls")


def scores(urls: DataFrame, model: DataFrame) -> DataFrame:
    """(key, score) of each row of ``urls`` (key, spelled); an empty URL has no row."""
    places = _positions(urls).select("key", "history", "char")
    # Each character is looked up once with all that can stand before it.
    rows, found = places.select("history", "char").distinct(), []
    for length in range(ORDER, -1, -1):
        known = model.where(F.length("history") == length).select(
            F.col("history").alias(f"_h{length}"), F.col("char").alias(f"_c{length}"), F.col("weight").alias(f"_w{length}"))
        rows = rows.join(known, (_suffix("history", length) == F.col(f"_h{length}")) & (F.col("char") == F.col(f"_c{length}")), "left")
        found.append(F.col(f"_w{length}"))
    weights = rows.select("history", "char", F.coalesce(*found, F.lit(0.0)).alias("weight"))
    return places.join(weights, ["history", "char"]).groupBy("key").agg(F.avg("weight").alias("score"))


def limit(scored: DataFrame) -> float:
    """The score from which on URLs are accepted, from rows (accepted, weight, score): fewest errors, each side weighing the same.

    Zero if one side has no examples.
    """
    bins = scored.groupBy(F.floor(F.col("score") / BIN).alias("bin")).agg(
        F.sum(F.when(F.col("accepted"), F.col("weight")).otherwise(0.0)).alias("yes"),
        F.sum(F.when(F.col("accepted"), 0.0).otherwise(F.col("weight"))).alias("no")).orderBy("bin").toPandas()
    if not bins["yes"].sum() or not bins["no"].sum():
        return 0.0
    right = bins["no"].cumsum() / bins["no"].sum() - bins["yes"].cumsum() / bins["yes"].sum()
    return float(bins["bin"][right.idxmax()] + 1) * BIN


def judged(pages: DataFrame, key: str = "page_id", url: str = "url", rules=RULES, unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """(key, host, path, rule, verdict, score) of each row of ``pages``; verdict: allow or block.

    Examples of rejected URLs are those whose host has an unwanted word, of accepted ones all others. URLs without a character to look at score 0. Repeated rows stay repeated; an empty table gives none.
    """
    host, path = split_url(F.coalesce(F.col(url), F.lit("")))
    spelled = spelled_out(F.coalesce(F.col(url), F.lit("")), rules)
    rows = pages.select(F.col(key).alias("_page"), host.alias("host"), path.alias("path"), spelled.alias("spelled"))
    rule, says = rule_of(F.col("host"), F.col("path"), rules)
    rows = materialize(rows.withColumn("rule", rule).withColumn("says", says).withColumn("key", F.xxhash64("spelled")), "urls")
    listed = F.col("host").rlike("|".join(unwanted))
    examples = balanced(rows.where("spelled != ''").select("key", "spelled", "rule", (~listed).alias("accepted")))
    model = train(examples)
    # Equal URLs are scored once.
    scored = materialize(scores(rows.select("key", "spelled").distinct(), model), "urls")
    least = limit(examples.join(scored, "key"))
    judged_rows = rows.join(scored, "key", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    return judged_rows.select(F.col("_page").alias(key), "host", "path", "rule", F.coalesce(
        "says", F.when(F.col("score") >= least, "allow").otherwise("block")).alias("verdict"), "score")

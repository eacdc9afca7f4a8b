"""Personal data in texts: fixed patterns, and identifiers found by the context they share with those.

Four fixed patterns give the seeds, each as a whole. Other instances are addresses with an @, numbers with
a + in front, groups of digits and words with a digit. The word before an instance and its own shape form its
lexical pattern. Patterns and instances make a graph that
is scored in rounds: a pattern is as credible as its instances, an instance that is no seed half as
credible as its patterns. Instances in patterns that end above a threshold, with enough different seeds, are
reported too, for example a card number with a typing error.

All of it is column expressions, joins and aggregates. Positions count code points, the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .text import SPACES, lower_ascii, text_of

# The patterns start where a run of their first characters starts or where the last match ended,
# and never give characters back, so each takes linear time on any text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"
INSTANCE = "|".join((
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+",
    r"\+[0-9]++(?:[\x20().-]*+[0-9]++)*+",
    r"(?<![A-Za-z0-9])[0-9]++(?:[\x20-][0-9]++(?![A-Za-z@]|\.[0-9]))++",
    r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+(?:[@._%+-][A-Za-z0-9]++)*+",
))
KINDS = ("email", "ip", "card", "phone")

ROUNDS = 3
#: What a pattern needs to add identifiers: its score, and different seeds.
CREDIBLE, SEEDS = 0.65, 5
#: What an instance that is no seed takes over from its patterns.
TAKEN_OVER = 0.5
#: Lengths summed up together, which keeps running sums fast in texts with very many matches.
RUN = 64
#: Characters of the blocks in which a text is read from the middle.
BLOCK = 4096


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(numbers: Column, join=lambda a, b: a + b) -> Column:
    """Running sums of an array of long, or what ``join`` makes of it instead; 0 must change nothing."""
    longer = lambda done, x: F.concat(done, F.array(join(x, F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)))))
    short = lambda part: F.aggregate(part, F.array().cast("array<bigint>"), longer)

    def whole(x: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(x) - 1) / RUN).cast("int")), lambda i: short(F.slice(x, i * RUN + 1, RUN)))
        return _let(parts, lambda p: _let(short(F.transform(p, lambda s: F.element_at(s, -1))), lambda before: F.flatten(
            F.transform(p, lambda s, i: F.transform(s, lambda v: join(v, F.coalesce(F.get(before, i - 1), F.lit(0))))))))

    return F.when(F.size(numbers) > 0, _let(numbers, whole)).otherwise(F.array().cast("array<bigint>"))


def _below(numbers: Column, limit: Column) -> Column:
    """How many of the sorted ``numbers`` are below ``limit``, by halving."""

    def halve(r: Column, _: Column) -> Column:
        middle = F.shiftright(r["low"] + r["high"], 1)
        more = F.get(numbers, middle) < limit
        return F.struct(F.when(more, middle + 1).otherwise(r["low"]).alias("low"), F.when(more, r["high"]).otherwise(middle).alias("high"))

    steps = F.sequence(F.lit(1), F.length(F.bin(F.size(numbers))))
    return F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.size(numbers).alias("high")), halve, lambda r: r["low"])


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap, as (start, end, word, gap); gap: the text since the last one."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(words: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(words))
        pairs = F.arrays_zip(words.alias("word"), gaps.alias("gap"))
        return _let(pairs, lambda p: F.zip_with(
            p, _running(F.transform(p, lambda x: (F.length(x["word"]) + F.length(x["gap"])).cast("long"))),
            lambda x, end: F.struct((end - F.length(x["word"])).alias("start"), end.alias("end"), x["word"].alias("word"), x["gap"].alias("gap"))))

    return _let(found, placed)


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right counts double."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(F.coalesce(v, F.lit(0)))) % 10 == 0


def _before(gap: Column) -> Column:
    """The last word of the text in front of a match, in lower case."""
    return lower_ascii(F.substring_index(F.rtrim(F.translate(gap, SPACES, " " * len(SPACES))), " ", -1))


def _shape(word: Column) -> Column:
    """What an identifier has in common with others of its kind, also where it breaks their rule.

    Addresses and numbers with a + have one shape each, numbers with dots one for each count of parts. Else
    digits are 9 and letters a, and it doesn't matter how digits are grouped.
    """
    plain = F.regexp_replace(F.translate(word, "012345678", "9" * 9), "[A-Za-z]+", "a")
    return (F.when(word.contains("@"), "@").when(word.startswith("+"), "+")
            .when(word.rlike(r"^[0-9]++(?:\.[0-9]++)++$"), F.regexp_replace(plain, "9+", "9"))
            .otherwise(F.regexp_replace(plain, r"(?<=9)[\x20-](?=9)", "")))


def _seeds(text: Column) -> Column:
    """Matches (start, kind, end, word, before) of the fixed patterns, sorted; kind: its place in KINDS."""
    digits = lambda m: F.regexp_replace(m["word"], "[^0-9]", "")
    rules = (
        (EMAIL, text.contains("@"), lambda m: F.lit(True)),
        (IP, text.rlike(r"[0-9]\.[0-9]"), lambda m: m["word"].rlike(IP_PARTS)),
        (CARD, text.rlike("[0-9][ -]?[0-9]"), lambda m: F.length(digits(m)).between(14, 19) & _luhn(digits(m))),
        (PHONE, text.contains("+"), lambda m: F.length(digits(m)).between(10, 15)),
    )

    def spans(kind: int, pattern: str, valid) -> Column:
        return F.transform(F.filter(_matches(text, pattern), valid), lambda m: F.struct(
            m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["word"].alias("word"), _before(m["gap"]).alias("before")))

    found = [F.when(likely, spans(kind, pattern, valid)) for kind, (pattern, likely, valid) in enumerate(rules)]
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,word:string,before:string>>")
    return F.sort_array(F.concat(*[F.coalesce(s, none) for s in found]))


def _instances(text: Column, seeds: Column) -> Column:
    """The seeds and all other instances (start, end, word, before, shape, kind); kind: null where it is no seed.

    Instances that share characters with a seed are left out.
    """
    def instance(m: Column, before: Column, kind: Column) -> Column:
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), m["word"].alias("word"),
                        before.alias("before"), _shape(m["word"]).alias("shape"), kind.alias("kind"))

    # An instance meets no seed if as many seeds end before it as start before its end.
    starts, ends = (F.sort_array(F.transform(seeds, lambda s: s[c])) for c in ("start", "end"))
    apart = lambda a, b: F.filter(_matches(text, INSTANCE), lambda m: _below(a, m["end"]) == _below(b, m["start"] + 1))
    others = _let(starts, lambda a: _let(ends, lambda b: apart(a, b)))
    return F.concat(F.transform(seeds, lambda s: instance(s, s["before"], s["kind"])),
                    F.transform(others, lambda m: instance(m, _before(m["gap"]), F.lit(None).cast("int"))))


def credible_patterns(instances: DataFrame, rounds: int = ROUNDS, credible: float = CREDIBLE, seeds: int = SEEDS) -> DataFrame:
    """(before, shape, kind) of the patterns that may add identifiers; kind: that of most of their seeds.

    ``instances`` has word, before, shape and kind, null where the word is no seed.
    """
    # One row per pattern and word, so a context that is repeated a million times counts once.
    pairs = materialize(instances.groupBy("before", "shape", "word").agg(F.max("kind").alias("kind"))
                        .withColumn("belief", F.col("kind").isNotNull().cast("double")), "pii")
    for _ in range(rounds):
        patterns = pairs.groupBy("before", "shape").agg((F.sum("belief") / (F.count("*") + 1)).alias("score"))
        words = pairs.join(patterns, ["before", "shape"]).groupBy("word").agg((TAKEN_OVER * F.avg("score")).alias("score"), F.max("kind").alias("known"))
        pairs = materialize(pairs.drop("belief").join(words, "word").select(
            "before", "shape", "word", "kind", F.when(F.col("known").isNotNull(), 1.0).otherwise(F.col("score")).alias("belief")), "pii")
    return (pairs.groupBy("before", "shape").agg(F.mode("kind", True).alias("kind"), F.count("kind").alias("seeds"),
                                                 (F.sum("belief") / (F.count("*") + 1)).alias("score"))
            .where((F.col("score") >= credible) & (F.col("seeds") >= seeds)).select("before", "shape", "kind"))


def found_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, print, fixed, spans) of each row: spans as arrays of (start, kind, end), sorted.

    ``fixed`` has the spans of the fixed patterns, ``spans`` those and the discovered ones. ``print`` is a
    hash of the text, which tells rows apart that share a key. Null, empty and blank texts have no spans;
    repeated rows stay repeated; an empty table gives none.
    """
    content = docs.select(F.col(key).alias("key"), F.xxhash64(text_of(text)).alias("print"), text_of(text).alias("text"))
    scanned = content.withColumn("seeds", _seeds(F.col("text"))).withColumn(
        "instances", F.when(F.col("text").rlike("[0-9@]"), _instances(F.col("text"), F.col("seeds"))))
    fixed = F.transform("seeds", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    scanned = materialize(scanned.select("key", "print", fixed.alias("fixed"), "instances"), "pii")
    instances = scanned.select("key", "print", F.explode("instances").alias("i")).select(
        "key", "print", "i.start", "i.end", "i.word", "i.before", "i.shape", "i.kind")
    patterns = credible_patterns(instances)
    added = (instances.where("kind is null").drop("kind").join(patterns, ["before", "shape"])
             .groupBy("key", "print").agg(F.collect_set(F.struct("start", "kind", "end")).alias("added")))
    joined = scanned.drop("instances").join(added.withColumnRenamed("print", "_print").withColumnRenamed("key", "_key"),
                                            F.col("key").eqNullSafe(F.col("_key")) & (F.col("print") == F.col("_print")), "left")
    return joined.select(F.col("key").alias(key), "print", "fixed", F.sort_array(F.when(
        F.col("added").isNotNull(), F.concat("fixed", "added")).otherwise(F.col("fixed"))).alias("spans"))


def count_of(spans: Column, kind: str) -> Column:
    """Number of the spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def _between(blocks: Column, start: Column, end: Column) -> Column:
    """Characters from ``start`` to ``end`` of a text cut into ``blocks``; never reads the text from its beginning."""
    first, last = (F.floor(x / BLOCK).cast("int") for x in (start, end))
    head = F.substring(F.get(blocks, first), (start % BLOCK + 1).cast("int"), F.least(end - start, F.lit(BLOCK)).cast("int"))
    tail = F.coalesce(F.substring(F.get(blocks, last), F.lit(1), (end % BLOCK).cast("int")), F.lit(""))
    return F.when(first == last, F.coalesce(head, F.lit(""))).otherwise(
        F.concat(head, F.array_join(F.slice(blocks, first + 2, F.greatest(last - first - 1, F.lit(0))), ""), tail))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with the name of its kind in brackets in place of each span; overlapping ones count as one."""
    kinds = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    reached = _running(F.transform(spans, lambda s: s["end"].cast("long")), F.greatest)

    def put(blocks: Column, reach: Column) -> Column:
        since = F.transform(spans, lambda s, i: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), F.coalesce(F.get(reach, i - 1), F.lit(0)).alias("at")))
        pieces = F.transform(F.filter(since, lambda s: s["start"] >= s["at"]), lambda s: F.concat(_between(blocks, s["at"], s["start"]), F.get(kinds, s["kind"])))
        return F.array_join(F.concat(pieces, F.array(_between(blocks, F.element_at(reach, -1), F.length(text)))), "")

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _let(blocks, lambda b: _let(reached, lambda r: put(b, r)))).otherwise(text)

"""Quality rules for documents: one table of thresholds, compiled into one Spark projection.

Everything is a column expression over the text, so the rules run inside the scan, without a shuffle
and without user functions, whatever the length of a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import BLANKS, SPACES, lower_ascii, text_of, words_of

SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it on with as was by "
    "der die und das von zu mit den ist im für auf ein "
    "le la les et des du un une est que pour dans qui "
    "el los de y en del se las por con no su"
).split()
WINDOW = 8

#: Measure, least and greatest value that pass. The measures are ratios, so the rules hold at any length.
RULES = (
    ("mean_word_chars", 2.0, 15.0),
    ("symbol_ratio", 0.0, 0.10),
    ("stop_word_ratio", 0.02, 1.0),
    ("dup_line_ratio", 0.0, 0.30),
    ("shouted_ratio", 0.0, 0.30),
)


def let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words inside runs of ``window`` words that occur twice or more, first ones included."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(placed, lambda p: F.filter(p, lambda x, j: (
            (F.get(p, j - 1)["h"] == x["h"]) | (F.get(p, j + 1)["h"] == x["h"]))))
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        # Each start covers the words up to the next one, a whole window at most.
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, j: F.least(F.lit(window), F.coalesce(F.get(s, j + 1) - at, F.lit(window)))),
            F.lit(0).cast("long"), lambda total, x: total + x))

    def count(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - window)
        hashes = let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: F.transform(
            starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(window)])))
        return F.when(F.size(w) <= window, F.lit(0).cast("long")).otherwise(
            let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h))))

    return let(words, count)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules are made of, as long columns."""
    content = text_of(text)
    lines = F.filter(F.split(content, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    words = words_of(content)
    return docs.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.translate(content, SPACES, "")).cast("long"),
        "n_symbols": (F.length(content) - F.length(F.translate(content, SYMBOLS, ""))).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words),
        "n_stop_words": F.size(F.filter(F.split(lower_ascii(content), BLANKS), lambda w: w.isin(STOP_WORDS))).cast("long"),
        "n_shouted": (F.length(content) - F.length(F.translate(content, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).cast("long"),
    })


def judged(docs: DataFrame, text: str = "text", rules=RULES) -> DataFrame:
    """``docs`` with its counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in repeated runs. ``kept``: not
    that, and every rule passes. Null, empty and blank texts count zero everywhere and fail. Rows
    stay one to one; columns of ``docs`` with the names of counts are replaced.
    """
    words = F.greatest("n_words", F.lit(1))
    chars = F.greatest("word_chars", F.lit(1))
    measures = {
        "mean_word_chars": F.col("word_chars") / words,
        "symbol_ratio": F.col("n_symbols") / chars,
        "stop_word_ratio": F.col("n_stop_words") / words,
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "shouted_ratio": F.col("n_shouted") / chars,
    }
    passes = F.lit(True)
    for name, least, most in rules:
        passes &= measures[name].between(least, most)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured(docs, text).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & passes)

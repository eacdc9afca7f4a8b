"""Trains the address tagger on the canonical list, measures it, stores it and applies it to distinct texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.tagger import PARTS, WORD, Tagger, tagged, train
from ..functions.text import is_blank, truthy
from ..sources.tables import spread, write_table
from .typed_lines import typed_line

#: Canonical addresses that the tagger is trained and measured with at most.
SAMPLE_ROWS = 25_000
#: Typed lines that a short list is trained with: its addresses are typed several times, each time differently.
LEAST_LINES = 15_000
#: One street in so many is kept out of training, to measure the tagger on.
HELD_OUT = 5

ROWS = "kind string, place int, word string, weights array<double>"


def _sample(canonical: DataFrame, rows: int) -> list[tuple]:
    """Parts of a bounded number of addresses, drawn by hash, and whether their street is held out."""
    parts = [F.coalesce(F.trim(c), F.lit("")).alias(c) for c in ("house", "predir", "street", "strtype", "aptnbr")]
    known = canonical.where(truthy(F.col("street"))).select(*parts, (F.crc32(F.upper("street")) % HELD_OUT == 0).alias("apart")).distinct()
    return [tuple(r) for r in known.orderBy(F.xxhash64(*known.columns), *known.columns).limit(rows).collect()]


def _words(line: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The line as the tagger cuts it into words."""
    return [(m.group(), label) for word, label in line for m in WORD.finditer(word)]


def learn_tagger(canonical: DataFrame, rows: int = SAMPLE_ROWS, seed: int = 7) -> tuple[Tagger, list[tuple[str, dict[str, str]]]]:
    """A tagger learned from ``rows`` canonical addresses at most, and typed lines of streets it was not taught, with their parts."""
    draw = random.Random(seed)
    lessons, kept_out = [], []
    sample = _sample(canonical, rows)
    for *parts, apart in sample * -(-LEAST_LINES // max(1, len(sample))):
        line = typed_line(*parts, draw)
        if not line:
            continue
        if apart:
            stated = {p: " ".join(w for w, label in line if label == p) for p in PARTS}
            kept_out.append((" ".join(w for w, _ in line), stated))
        else:
            lessons.append(_words(line))
    return train(lessons), kept_out


def same_part(found: str, stated: str) -> bool:
    """Whether a part was found, whatever its outer marks."""
    return found.strip(".#") == stated.strip(".#")


def accuracy(tagger: Tagger, lines: list[tuple[str, dict[str, str]]]) -> dict[str, float]:
    """Share of lines whose part is right, for each part and for all five together."""
    right = {p: 0 for p in (*PARTS, "all")}
    for found, (_, stated) in zip(tagger.tag([text for text, _ in lines]), lines):
        same = {p: same_part(found[p], stated[p]) for p in PARTS}
        for p in PARTS:
            right[p] += same[p]
        right["all"] += all(same.values())
    return {p: n / max(1, len(lines)) for p, n in right.items()}


def store_tagger(spark: SparkSession, tagger: Tagger, path: str) -> None:
    """Write the tagger as a table: one row of weights, one per label, for each kind, place and word."""
    rows = [(kind, place, tagger.words[at - 2] if kind == "word" and at > 1 else str(at), weights.tolist())
            for kind, table in tagger.weights.items() for place, plane in enumerate(table if table.ndim == 3 else table[None])
            for at, weights in enumerate(plane)]
    write_table(spark.createDataFrame(rows, ROWS), path)


def stored_tagger(spark: SparkSession, path: str) -> Tagger:
    """The tagger that ``store_tagger`` wrote."""
    rows = spark.read.parquet(path).collect()
    words = sorted({r.word for r in rows if r.kind == "word" and not (r.word.isdigit() and int(r.word) < 2)})
    tagger = Tagger(words)
    for r in rows:
        table = tagger.weights[r.kind]
        at = tagger.word_at[r.word] if r.kind == "word" and r.word in tagger.word_at else int(r.word)
        (table[r.place] if table.ndim == 3 else table)[at] = np.array(r.weights)
    return tagger


def tag_texts(texts: DataFrame, tagger: Tagger, raw: str = "raw_address") -> DataFrame:
    """Each distinct text of column ``raw`` that has a word, with its parts as typed."""
    distinct = spread(texts.select(raw).where(~is_blank(F.col(raw))).distinct(), raw)
    parts = distinct.select(raw, tagged(distinct.sparkSession, tagger)(F.col(raw)).alias("parts"))
    return parts.select(raw, "parts.*")

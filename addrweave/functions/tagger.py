"""A trained tagger that tells which words of a typed address line state which of its parts.

Every word gets a score for each label from itself and its neighbours, as words and by their shapes, and
each pair of labels next to each other has a score of its own. The best labels of a whole line follow by
the Viterbi algorithm, for all lines of a batch at once. Weights are learned by the averaged perceptron.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ._ship import by_value

by_value(__name__)

PARTS = ("street_number", "pre_directional", "street_name", "street_type", "unit")
#: Labels of words: the parts, marks such as "Apt" before a unit, and anything else.
LABELS = (*PARTS, "mark", "other")
OTHER = LABELS.index("other")
#: A word ends at blanks, commas and semicolons, between a letter and a digit after it, and before a capital inside it.
WORD = re.compile(r"#|[^\s#,;](?:(?!(?<=[^\W\d_])\d|(?<=[a-z])[A-Z])[^\s#,;])*")
SHAPES = [(re.compile(pattern), name) for pattern, name in (
    (r"#", "#"), (r"\d+", "9"), (r"\d+(?:st|nd|rd|th)", "9th"), (r"\d+[a-z]", "9a"), (r"\d+[-/]\d+", "9-9"), (r"\d.*", "9.."),
    (r"[^\W\d_]", "a"), (r"[^\W\d_]{2,3}", "aaa"), (r"[^\W\d_]{4,}", "word"))]
OUTER = ".,;:#()'\""
#: Rows that words and shapes have beside the known ones: no word there, and an unknown one.
NONE, UNKNOWN = 0, 1
#: Places that are looked at from a word.
NEAR = (-1, 0, 1)


def plain(word: str) -> str:
    """The word as it is looked up: lower case, without outer marks."""
    return word.lower().strip(OUTER) or word


def shape(word: str) -> str:
    """Kind of a plain word by its characters."""
    return next((name for pattern, name in SHAPES if pattern.fullmatch(word)), "mixed")


class Tagger:
    """Weights of words and shapes at each near place, and of pairs of labels."""

    def __init__(self, words: Sequence[str], weights: dict[str, np.ndarray] | None = None):
        self.words = list(words)
        self.word_at = {w: i + 2 for i, w in enumerate(self.words)}
        self.shape_at = {name: i + 2 for i, name in enumerate([*(n for _, n in SHAPES), "mixed"])}
        n = len(LABELS)
        self.weights = weights or {"word": np.zeros((3, len(words) + 2, n)), "shape": np.zeros((3, len(self.shape_at) + 2, n)),
                                   "pair": np.zeros((n + 1, n)), "end": np.zeros((1, n))}

    def places(self, lines: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words and shapes of each line of plain words, with one empty place before and one or more after."""
        width = max(map(len, lines), default=0) + 2
        words, shapes = np.zeros((2, len(lines), width), np.int64)
        for row, line in enumerate(lines):
            words[row, 1 : len(line) + 1] = [self.word_at.get(w, UNKNOWN) for w in line]
            shapes[row, 1 : len(line) + 1] = [self.shape_at[shape(w)] for w in line]
        return words, shapes

    def best(self, words: np.ndarray, shapes: np.ndarray) -> np.ndarray:
        """Labels with the highest total score of each line (-1: no word)."""
        w, n = self.weights, words.shape[1] - 2
        lengths = (words > NONE).sum(axis=1)
        score = sum(w[kind][k, at[:, 1 + d : 1 + d + n]] for kind, at in (("word", words), ("shape", shapes)) for k, d in enumerate(NEAR))
        came = np.zeros((n, len(words), len(LABELS)), np.int64)
        total = np.zeros((len(words), len(LABELS)))
        for at in range(n):
            ways = w["pair"][-1][None, None] if not at else total[:, :, None] + w["pair"][:-1]
            came[at] = ways.argmax(axis=1)
            now = ways.max(axis=1) + score[:, at]
            total = np.where((at < lengths)[:, None], now, total)
        out = np.full((len(words), n), -1)
        label = (total + w["end"]).argmax(axis=1)
        rows = np.arange(len(words))
        for at in reversed(range(n)):
            inside = at < lengths
            out[inside, at] = label[inside]
            label = np.where(inside, came[at, rows, label], label)
        return out

    def _add(self, words: np.ndarray, shapes: np.ndarray, labels: np.ndarray, step: int, into: dict[str, np.ndarray]) -> None:
        """Add ``step`` to every weight that scores these labels."""
        row, at = np.nonzero(labels >= 0)
        label = labels[row, at]
        for k, d in enumerate(NEAR):
            np.add.at(into["word"], (k, words[row, at + 1 + d], label), step)
            np.add.at(into["shape"], (k, shapes[row, at + 1 + d], label), step)
        np.add.at(into["pair"], (np.where(at > 0, labels[row, at - 1], len(LABELS)), label), step)
        last = (labels >= 0).sum(axis=1) - 1
        np.add.at(into["end"], (0, labels[np.arange(len(labels)), last]), step)

    def tag(self, texts: list[str | None]) -> list[dict[str, str]]:
        """The words of each text that state each part, '' where there are none."""
        spans = [[m.span() for m in WORD.finditer(t or "")] for t in texts]
        out = [dict.fromkeys(PARTS, "") for _ in texts]
        # Lines of similar length are tagged together; very long ones leave no room for others.
        order = sorted((i for i in range(len(texts)) if spans[i]), key=lambda i: len(spans[i]))
        start = 0
        while start < len(order):
            end = start + max(1, 20_000 // len(spans[order[min(len(order), start + 1000) - 1]]))
            rows = order[start : min(end, start + 1000)]
            labels = self.best(*self.places([[plain(texts[i][a:b]) for a, b in spans[i]] for i in rows]))
            for i, line in zip(rows, labels):
                for part, name in enumerate(PARTS):
                    # The first run of words with the label; further ones are remarks.
                    if (at := np.flatnonzero(line == part)).size:
                        last = at[0] + np.argmin(np.append(np.diff(at), 0) == 1)
                        words = texts[i][spans[i][at[0]][0] : spans[i][last][1]]
                        out[i][name] = " ".join(words.split()).strip(OUTER)
            start += len(rows)
        return out


def train(lines: list[list[tuple[str, str]]], seen: int = 5, rounds: int = 12, group: int = 64, seed: int = 1) -> Tagger:
    """Tagger learned from lines of (word, label); words that occur less than ``seen`` times or hold a digit are unknown.

    Half of the names are shown as unknown words, so streets that no line holds are recognised as well.
    """
    draw = np.random.default_rng(seed)
    plains = [[plain(w) for w, _ in line] for line in lines]
    counts = Counter(w for line in plains for w in line if not re.search(r"\d", w))
    tagger = Tagger(sorted(w for w, n in counts.items() if n >= seen))
    words, shapes = tagger.places(plains)
    gold = np.full((len(lines), words.shape[1] - 2), -1)
    for row, line in enumerate(lines):
        gold[row, : len(line)] = [LABELS.index(label) for _, label in line]
    names = gold == LABELS.index("street_name")
    total, steps = {k: np.zeros_like(v) for k, v in tagger.weights.items()}, 0
    for _ in range(rounds):
        order = draw.permutation(len(lines))
        hidden = words.copy()
        hidden[:, 1:-1][names & (draw.random(names.shape) < 0.5)] = UNKNOWN
        for rows in np.array_split(order, max(1, len(order) // group)):
            found = tagger.best(hidden[rows], shapes[rows])
            wrong = rows[(found != gold[rows]).any(axis=1)]
            if wrong.size:
                tagger._add(hidden[wrong], shapes[wrong], gold[wrong], 1, tagger.weights)
                tagger._add(hidden[wrong], shapes[wrong], found[(found != gold[rows]).any(axis=1)], -1, tagger.weights)
            steps += 1
            for k, v in tagger.weights.items():
                total[k] += v
    return Tagger(tagger.words, {k: v / max(1, steps) for k, v in total.items()})


def tagged(spark: SparkSession, tagger: Tagger):
    """Column function: struct of the parts of each text, as typed. The tagger is broadcast; its size is bounded by its training lines."""
    shared = spark.sparkContext.broadcast(tagger)

    @F.arrow_udf(", ".join(f"{p} string" for p in PARTS))
    def parts(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.tag(texts.to_pylist()), pa.struct([(p, pa.string()) for p in PARTS]))

    return parts

"""Toxicity in several categories by a chain of linear classifiers.

The categories are predicted in order, and each model also sees the probabilities of the categories
before it. A model trained on probabilities that earlier models gave for their own training rows would
trust them too much, so training uses out-of-fold ones: each row's come from models that never saw it.
The other inputs are the words and word stems whose presence tells the labels apart best: in languages
that inflect or compound, an insult has many forms, and what gives it away is several words of one stem.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions._ship import by_value

by_value(__name__)

#: Labelled rows that the models are fitted to and words they look at, at most.
SAMPLE_ROWS, WORDS = 10_000, 200
FOLDS, STEPS, PENALTY = 5, 12, 1.0
#: A word is an insult if so many examples have it and this share of them is toxic; a text with so many insults is abusive.
INSULT_DOCS, INSULT_SHARE, HEAPED = 5, 0.9, 3
LETTERS = r"[^\W\d_]+"
#: Letters of a stem, and how many different words of one stem are told apart.
STEM, FORMS = 4, 4


def features(text: str | None) -> set[str]:
    """Words of a text in lower case, and ``stem*n`` where at least n different words begin with a stem."""
    words = set(re.findall(LETTERS, (text or "").lower()))
    stems = Counter([w[:STEM] for w in words])
    return words.union(f"{stem}*{n}" for stem, forms in stems.items() for n in range(1, min(forms, FORMS) + 1))


def _logistic(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a penalised logistic regression by Newton steps; the last one is the constant."""
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    penalty = np.full(rows.shape[1], PENALTY)
    penalty[-1] = 1e-3
    weights = np.zeros(rows.shape[1])
    for _ in range(STEPS):
        chance = _chance(rows, weights)
        slope = rows.T @ (labels - chance) - penalty * weights
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + np.diag(penalty)
        weights += np.linalg.solve(bend, slope)
    return weights


def _chance(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    if rows.shape[1] < len(weights):
        rows = np.hstack([rows, np.ones((len(rows), 1))])
    return 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))


class ToxicityChain:
    """Fitted words and one linear model per category."""

    def __init__(self, words: list[str], rows: np.ndarray, labels: np.ndarray, folds: np.ndarray):
        self.words = {w: i for i, w in enumerate(words)}
        self.models = []
        for label in labels.T:
            unseen = np.zeros(len(rows))
            for fold in range(FOLDS):
                out = folds == fold
                unseen[out] = _chance(rows[out], _logistic(rows[~out], label[~out]))
            self.models.append(_logistic(rows, label))
            rows = np.hstack([rows, unseen[:, None]])

    def rows(self, texts: list[str | None]) -> np.ndarray:
        """Which of the words each text has."""
        out = np.zeros((len(texts), len(self.words)))
        for row, text in zip(out, texts):
            row[[self.words[w] for w in self.words.keys() & features(text)]] = 1
        return out

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """Probability of each category, in the order of the chain."""
        rows, given = self.rows(texts), len(self.words)
        for weights in self.models:
            rows = np.hstack([rows, _chance(rows, weights)[:, None]])
        return rows[:, given:]


def with_insults(examples: DataFrame, toxic: str = "toxic") -> DataFrame:
    """``examples`` (key, text, ``toxic``) with 0/1 columns ``insulting`` and ``abusive``: toxic texts with one insult or more, and with ``HEAPED``.

    Insults are the words of any language that ``INSULT_DOCS`` examples or more have, nearly all of them toxic.
    """
    mark = F.coalesce(F.col(toxic).cast("int"), F.lit(0))
    words = examples.select("key", mark.alias("mark"), F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))).alias("word"))
    insults = words.groupBy("word").agg(F.count("*").alias("df"), F.sum("mark").alias("hits")).where(
        (F.col("df") >= INSULT_DOCS) & (F.col("hits") >= INSULT_SHARE * F.col("df"))).select("word")
    # All of this is as small as the examples.
    counts = words.join(insults, "word").groupBy("key").agg(F.count_distinct("word").alias("_insults"))
    has = lambda n: (mark * F.coalesce(F.col("_insults") >= n, F.lit(False)).cast("int"))
    return examples.join(counts, "key", "left").withColumns({"insulting": has(1), "abusive": has(HEAPED)}).drop("_insults")


def fit(examples: DataFrame, categories: list[str], words: int = WORDS) -> ToxicityChain:
    """Chain over the 0/1 columns ``categories`` of ``examples``, a bounded table that also has key and text.

    Null labels count as 0. The inputs are the words and stems with the largest difference in how often they
    occur in documents with and without any category, against what chance would give.
    """
    marks = [F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(f"c{i}") for i, c in enumerate(categories)]
    present = F.pandas_udf(lambda texts: pd.Series([list(features(t)) for t in texts], dtype=object), "array<string>")
    rows = examples.select("key", "text", *marks).withColumn("mark", F.greatest(F.lit(0), *[F.col(f"c{i}") for i in range(len(categories))]))
    size = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("mark"), F.lit(0)).alias("p")).first()
    share = size.p / max(size.n, 1)
    found = (rows.select(F.explode(present("text")).alias("word"), "mark").groupBy("word")
             .agg(F.count("*").alias("df"), F.sum("mark").alias("hits")).where("df >= 5")
             .withColumn("surprise", (F.col("hits") - share * F.col("df")) / F.sqrt(share * (1 - share) * F.col("df") + 1))
             .orderBy(F.abs("surprise").desc(), "word").limit(words).select("word").toPandas())
    chosen = sorted(found["word"])
    kept = F.pandas_udf(lambda texts: pd.Series([sorted(features(t).intersection(chosen)) for t in texts], dtype=object), "array<string>")
    fitted = rows.select("key", *[f"c{i}" for i in range(len(categories))], kept("text").alias("words"),
                         F.pmod(F.xxhash64("key", F.lit("fold")), F.lit(FOLDS)).alias("fold")).toPandas().sort_values("key")
    place = {w: i for i, w in enumerate(chosen)}
    x = np.zeros((len(fitted), len(chosen)))
    for row, seen in zip(x, fitted["words"]):
        row[[place[w] for w in seen]] = 1
    return ToxicityChain(chosen, x, fitted[[f"c{i}" for i in range(len(categories))]].to_numpy(float), fitted["fold"].to_numpy())


def toxicity_scores(chain: ToxicityChain, text: str | Column) -> Column:
    """Array of the category probabilities of each text; null and empty texts get those of a text without words."""

    @F.pandas_udf("array<double>")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(list(chain.predict(texts.tolist())), dtype=object)

    return score(text)

"""Text quality by a linear model on word n-grams.

A document is the set of its words, signs and pairs of neighbours. Each is
scaled by the log ratio of its frequency in good and in poor documents (naive
Bayes), and a support vector machine with hinge loss is fitted on the scaled
indicators by dual coordinate descent. A logistic curve, fitted on documents
that the machine has not seen, turns its margin into a probability.

Texts without any known n-gram, null ones included, get the score of a margin
of 0. Without labelled documents of both kinds every score is the known share
of good ones, or 1.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.training import logistic, probability

MAX_ROWS = 2000  # labelled documents of each kind that are learned from
MAX_GRAMS = 100_000
MIN_DOCS = 3  # that have an n-gram
COST = 1.0
TURNS = 20
TOKEN = re.compile(r"\w+|[^\w\s]+")
AGAIN = "\n"  # stands for a token that repeats at once


def tokens(text: str | None) -> list[str]:
    found = TOKEN.findall((text or "").lower())
    return [AGAIN if t == before else t for t, before in zip(found, [None, *found], strict=False)]


def grams(text: str | None) -> set:
    found = tokens(text)
    return {*found, *zip(found, found[1:], strict=False)}


def dual_coordinate_descent(rows: list[np.ndarray], scale: np.ndarray, labels: np.ndarray,
                            cost: float = COST, turns: int = TURNS) -> np.ndarray:
    """Weights of the L2-regularised hinge-loss machine. A row lists its
    indicators; their values are ``scale``, with the row at length 1."""
    rng = np.random.default_rng(0)
    weights, alpha = np.zeros(len(scale)), np.zeros(len(rows))
    values = [scale[r] / (np.linalg.norm(scale[r]) or 1) for r in rows]
    for _ in range(turns):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            row, x, y = rows[i], values[i], labels[i]
            gradient = y * (x @ weights[row]) - 1
            new = min(max(alpha[i] - gradient, 0.0), cost)
            if new != alpha[i]:
                weights[row] += (new - alpha[i]) * y * x
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return weights


@dataclass
class QualityModel:
    numbers: dict
    scale: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def known(self, found: set) -> np.ndarray:
        return np.array([n for n in map(self.numbers.get, found) if n is not None], np.int64)

    def margin(self, row: np.ndarray) -> float:
        return float(self.scale[row] @ self.weights[row] / (np.linalg.norm(self.scale[row]) or 1))

    def scorer(self) -> Callable[[str | None], float]:
        return lambda text: probability(self.slope, self.offset, self.margin(self.known(grams(text))))


def fit(rows: list[tuple[str, int]]) -> QualityModel:
    """A model from (text, label) rows, label 1 for good text."""
    rows = sorted(rows)
    learn, check = [r for i, r in enumerate(rows) if i % 4], rows[::4]
    share = sum(label for _, label in rows) / len(rows) if rows else 1.0
    if any(len({label for _, label in part}) < 2 for part in (learn, check)):
        return QualityModel({}, np.zeros(0), np.zeros(0), 0.0, float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    # a pair is frequent only if both its tokens are: the others aren't counted
    single = Counter(t for text, _ in learn for t in set(tokens(text)))
    frequent = {t for t, n in single.items() if n >= MIN_DOCS}
    counts = [Counter(), Counter()]
    for text, label in learn:
        counts[label].update(g for g in grams(text)
                             if (g in frequent if isinstance(g, str) else frequent.issuperset(g)))
    kept = sorted((-n, str(g), g) for g, n in (counts[0] + counts[1]).items() if n >= MIN_DOCS)[:MAX_GRAMS]
    numbers = {g: i for i, (_, _, g) in enumerate(kept)}
    poor, good = (np.array([c[g] for g in numbers], float) + 1 for c in counts)
    scale = np.log(good / good.sum()) - np.log(poor / poor.sum())
    model = QualityModel(numbers, scale, np.zeros(len(scale)), 1.0, 0.0)
    model.weights = dual_coordinate_descent([model.known(grams(text)) for text, _ in learn], scale,
                                            np.array([2 * label - 1 for _, label in learn]))
    model.slope, model.offset = logistic(np.array([model.margin(model.known(grams(text))) for text, _ in check]),
                                         np.array([label for _, label in check]))
    return model


def quality(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """A function from a text column to the probability that it is good."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = shared.value.scorer()
        for texts in batches:
            yield pd.Series([of(t) for t in texts], dtype="float64")

    return score

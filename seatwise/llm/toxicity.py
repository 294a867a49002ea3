"""Toxic text by compression distance.

Two zstandard dictionaries are trained on labelled text, one on ordinary and
one on toxic documents. Toxic documents are mostly ordinary language, so only
their stretches made of character sequences that ordinary documents lack are
trained on. Each two neighbouring words of a text are a window. A window that
the toxic dictionary shortens by more than the ordinary one speaks for
toxicity; how far it must do so is calibrated on labelled documents that the
dictionaries have not seen.

Texts without a word, null ones included, get the score of a text whose windows
say nothing. Without labelled documents of both kinds every score is that of
the known share of toxic ones, or 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.compression import LEAD, compressed_lengths, trained_content
from seatwise.llm.training import logistic, probability

MAX_ROWS = 1500  # labelled documents of each kind that are learned from
TOXIC_BYTES, ORDINARY_BYTES = 8192, 100_000
GRAMS = (5,)  # lengths of telling character sequences
MIN_SHARE = 0.02  # of toxic documents that have a telling character sequence
MIN_RATIO = 10  # of its share among toxic to that among ordinary documents
WORD = re.compile(r"\w+")


def _words(text: str | None) -> list[str]:
    """Lower-case words; a word that repeats at once counts once."""
    words = WORD.findall((text or "").lower())
    return [w for w, before in zip(words, [None, *words], strict=False) if w != before]


def _windows(words: list[str]) -> list[bytes]:
    lead = LEAD.decode()
    return [f"{lead} {a} {b} ".encode() for a, b in zip(words, words[1:] or [""], strict=False)]


def _one_of_copies(rows: list[tuple[str, int]]) -> list[tuple[list[str], int]]:
    """Words and labels, mostly without near copies: texts whose least hash of
    five words is the same count once."""
    found = {}
    for text, label in rows:
        words = _words(text)
        grams = (" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4)))
        found.setdefault(min(map(xxhash.xxh64_intdigest, grams)), (words, label))
    return list(found.values())


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    slope: float
    offset: float

    def scorer(self) -> Callable[[str | None], float]:
        excess = self._excess()
        return lambda text: probability(self.slope, self.offset, excess(_words(text)))

    def _excess(self) -> Callable[[list[str]], float]:
        """By how many bytes the toxic dictionary is ahead: in the window where
        it is most, and less so in the others."""
        toxic, ordinary = compressed_lengths(self.toxic), compressed_lengths(self.ordinary)
        (nothing,) = toxic([LEAD])
        saved = len(LEAD) - nothing + 2

        def excess(words: list[str]) -> float:
            windows = _windows(words)
            # only where the toxic dictionary saves bytes can it be ahead
            short = [(w, n) for w, n in zip(windows, toxic(windows), strict=True) if len(w) - n > saved]
            lengths = ordinary(w for w, _ in short)
            ahead = sorted([0, *(n - m for n, (_, m) in zip(lengths, short, strict=True))])
            return ahead[-1] + 0.25 * sum(x for x in ahead[-4:-1] if x > 2)

        return excess


def _dictionaries(docs: list[tuple[list[str], int]]) -> ToxicityModel:
    """The two dictionaries, with no calibration yet."""
    toxic, ordinary = ([words for words, label in docs if label == kind] for kind in (1, 0))
    grams = lambda line: {line[i:i + n] for n in GRAMS for i in range(len(line) - n + 1)}
    lines = [f" {' '.join(words)} " for words in toxic]
    within = Counter(g for line in lines for g in grams(line))
    telling = {g for g, n in within.items() if n >= max(2, MIN_SHARE * len(toxic))}
    outside = Counter(g for words in ordinary for g in grams(f" {' '.join(words)} ") & telling)
    telling = {g for g in telling
               if within[g] / len(toxic) > MIN_RATIO * (outside[g] + 1) / (len(ordinary) + 1)}
    stretches = []
    for line in lines:
        inside = np.zeros(len(line) + 1, np.int8)
        for n in GRAMS:
            for i in range(len(line) - n + 1):
                if line[i:i + n] in telling:
                    inside[i:i + n] = 1
        edges = np.flatnonzero(np.diff(inside, prepend=0))
        stretches += [line[a:b].encode() for a, b in zip(edges[::2], edges[1::2], strict=True)]
    plain = [f" {' '.join(words[i:i + 8])} ".encode() for words in ordinary for i in range(0, len(words), 8)]
    return ToxicityModel(trained_content(stretches, TOXIC_BYTES), trained_content(plain, ORDINARY_BYTES), 0, 0)


def fit(rows: list[tuple[str, int]]) -> ToxicityModel:
    """A model from (text, label) rows, label 1 for toxic. Each half of them is
    judged with dictionaries from the other to calibrate the final ones."""
    docs = _one_of_copies(sorted(rows))
    halves = docs[::2], docs[1::2]
    if any(len({label for _, label in half}) < 2 for half in halves):
        share = sum(label for _, label in docs) / max(1, len(docs))
        return ToxicityModel(b"", b"", 0.0, float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    ahead, labels = [], []
    for learn, check in (halves, halves[::-1]):
        excess = _dictionaries(learn)._excess()
        ahead += [excess(words) for words, _ in check]
        labels += [label for _, label in check]
    model = _dictionaries(docs)
    model.slope, model.offset = logistic(np.array(ahead, float), np.array(labels))
    return model


def toxicity(spark: SparkSession, model: ToxicityModel) -> Callable[[Column], Column]:
    """A function from a text column to the probability that it is toxic."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = shared.value.scorer()
        for texts in batches:
            yield pd.Series([of(t) for t in texts], dtype="float64")

    return score

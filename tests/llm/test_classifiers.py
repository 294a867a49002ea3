"""Held-out accuracy on small made-up corpora, and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatwise.llm import language, quality, toxicity
from seatwise.llm.training import in_fold, labelled_sample

WORDS = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in ("na", "ro", "ti", "sel", "mur")]
# made up for the test: words that mark toxic text
RUDE = ["grobschnauz", "lumpenhund", "dreckspatz"]


def text(rng, words=WORDS, n=60):
    return " ".join(rng.choice(words) for _ in range(n))


def corpus(rng, n, make):
    return [(make(rng, i % 2), i % 2) for i in range(n)]


def accuracy(model, rows, cut=0.5):
    score = model.scorer()
    return np.mean([(score(t) >= cut) == label for t, label in rows])


def test_toxicity_held_out():
    def make(rng, toxic):
        words = text(rng).split()
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(RUDE))
        return " ".join(words)

    rng = random.Random(1)
    model = toxicity.fit(corpus(rng, 300, make))
    assert accuracy(model, corpus(rng, 100, make)) > 0.95
    assert 0 <= model.scorer()(None) == model.scorer()("") < 0.5


def test_quality_held_out():
    def make(rng, good):
        return text(rng) if good else " | ".join(text(rng).split())

    rng = random.Random(2)
    model = quality.fit(corpus(rng, 300, make))
    assert accuracy(model, corpus(rng, 100, make)) > 0.95
    assert model.scorer()(None) == model.scorer()("")


@pytest.mark.parametrize("module", [toxicity, quality])
@pytest.mark.parametrize("rows", [[], [("a", 1)], [("a", 0), ("b", 0)]])
def test_too_few_labels_give_a_constant(module, rows):
    score = module.fit(rows).scorer()
    assert score("x y") == score(None) and 0 <= score("x y") <= 1


def test_language_held_out():
    rng = random.Random(3)
    tongues = {"aa": WORDS, "bb": [w[::-1] + "q" for w in WORDS]}
    rows = [(text(rng, words), lang) for lang, words in tongues.items() for _ in range(50)]
    identify = language.identifier(language.fit(rows))
    assert all(identify(text(rng, words, 12))[0] == lang for lang, words in tongues.items() for _ in range(20))
    assert identify(None) == identify("12 !") == identify("½ ² Ⅷ") == ("und", 0.0, False)
    assert language.identifier({})("word")[0] == "und"


def test_sample_skips_unclear_and_held_out_labels(spark):
    docs = spark.createDataFrame([(i, f"t{i}") for i in range(20)] + [(None, "x"), (3, None), (4, "t4")],
                                 "doc_id long, text string").withColumn("label", F.lit("clash"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)] + [(5, 0), (6, None), (None, 1), (7, 1)],
                                   "doc_id long, label int")
    rows = labelled_sample(docs, labels, lambda i: ~in_fold(i, 4, 2), 100)
    held = {r.doc_id for r in docs.where(in_fold(F.col("doc_id"), 4, 2)).collect()}
    assert dict(rows) == {f"t{i}": i % 2 for i in range(20) if i not in held | {5}}
    assert labelled_sample(docs, labels.limit(0), lambda i: F.lit(True), 9) == []

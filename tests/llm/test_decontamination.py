"""Matches with test items against a plain search for every window."""

import random
import re

import pytest
from pyspark.sql import functions as F

from seatwise.llm.decontamination import (index_items, match_texts, matched_words, remove_leaks,
                                          with_leaks)

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items, window):
    """Hit word places and ids of occurring items, window by window."""
    doc, hit, ids = plain_words(text), set(), set()
    for item_id, item in items:
        words = plain_words(item)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            for k in range(len(doc) - size + 1):
                if doc[k:k + size] == words[i:i + size]:
                    hit.update(range(k, k + size))
                    ids.add(item_id)
    return len(doc), hit, ids


def made_up_text(rng, n):
    return rng.choice([" ", ", ", "\n", "-"]).join(
        rng.choice(["a", "B", "c", "dé", "É", "7", "x_y"]) for _ in range(n))


@pytest.mark.parametrize("seed", range(8))
def test_matches_equal_plain_search(seed):
    rng = random.Random(seed)
    items = [(str(i), made_up_text(rng, rng.choice([0, 1, 3, 4, 9]))) for i in range(6)]
    texts = [made_up_text(rng, rng.randint(0, 40)) for _ in range(20)] + [None, "", items[-1][1]]
    for text, found in zip(texts, match_texts(texts, index_items(items, 4)), strict=True):
        n, hit, ids = plain_hits(text, items, 4)
        assert found["n_words"] == n
        assert {p for m in found["matches"] for p in range(m["start"], m["start"] + m["n_words"])} == hit
        assert {m["item_id"] for m in found["matches"]} == ids


def test_longest_match_and_place():
    items = index_items([("q", "one two three four five six")], 3)
    (found,) = match_texts(["zero ONE, two three; four 9 five six"], items)
    assert found["matches"] == [{"item_id": "q", "item_start": 0, "start": 1, "n_words": 4}]


def test_blocks_and_odd_rows(spark):
    items = spark.createDataFrame([(1, "p q r s"), (1, "p q r s"), (2, None), (None, "t u v"), (3, "..")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "a P q r b"), (1, None), (None, "t u v"), (4, ""), (4, "p q")],
                                 "doc_id long, text string")
    for block_chars in (1, 1000):
        found = with_leaks(docs, items, "x", 3, block_chars)
        rows = found.select("doc_id", "x.n_words", matched_words(F.col("x.matches")).alias("hit")).collect()
        assert sorted(tuple(r)[1:] for r in rows) == [(0, 0), (0, 0), (2, 0), (3, 3), (5, 3)]
    clash = docs.withColumn("matches", F.lit(1)).withColumn("n_words", F.lit(2))
    kept = remove_leaks(clash, items, 3)
    assert kept.columns == clash.columns and kept.count() == 3
    assert remove_leaks(docs, items.limit(0), 3).count() == 5
    assert remove_leaks(docs.limit(0), items, 3).count() == 0
